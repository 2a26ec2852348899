"""Domain-agnostic DataFrame operators that tolerate severe key skew."""
