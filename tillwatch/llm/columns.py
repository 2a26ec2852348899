"""Column expressions for text, URLs and HTML."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"

# HTML elements that start a new line in the extracted text.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|"
    "li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
# Common HTML entities. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def sanitize_utf8(column_name: str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty(column_name))


def cast_id_to_long(column_name: str = "doc_id") -> Column:
    """Cast an ID column to a 64-bit integer."""
    return col(column_name).cast("long").alias(column_name)


def url_host(url_col: str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    host = regexp_extract(text_or_empty(url_col), _URL_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url_col: str = "url") -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(text_or_empty(url_col), _URL_PATTERN, 2)


def extract_visible_text(html_col: str = "html") -> Column:
    """Extract text from HTML, one line per block element, stripping tags, comments, scripts and styles."""
    hidden_content_pattern = (
        r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
    )
    text = regexp_replace(text_or_empty(html_col), hidden_content_pattern, "")
    text = regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*+>", "\n")
    text = regexp_replace(text, r"<[A-Za-z/!?][^<>]*+>", "")
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return array_join(array_remove(split(text, "\n"), ""), "\n")
