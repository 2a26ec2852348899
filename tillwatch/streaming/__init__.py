"""Structured Streaming job support: checkpoints, watermarks, event patterns and replays."""
