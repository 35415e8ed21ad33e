"""Operators that turn a web crawl into training data for language models.

All operators follow these conventions; see each operator's docstring for details:

- Null text is treated as an empty string, and text is never truncated when read, regardless of length.
- Ids are opaque labels. Null and duplicate ids are passed through, and each row is evaluated on its own content.
- Operators read only the columns they declare, so other input columns never collide with internal ones.
  Functions that filter or replicate rows return the input columns unchanged.
- Empty input produces an empty result with the usual schema.
"""
