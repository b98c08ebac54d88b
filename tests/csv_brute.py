"""A plain character-by-character CSV reader used to check the Spark parser.

It follows the same quoting rules on one file at a time, in memory, and is
meant only for small test inputs.
"""

from __future__ import annotations

STANDARD = [
    "video_id", "trending_date", "title", "channel_title", "category_id",
    "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
    "thumbnail_link", "comments_disabled", "ratings_disabled",
    "video_error_or_removed", "description",
]


def _records(lines: list[tuple[int, str]]):
    """Yields (first_line_no, fields or None if malformed) per record."""
    i = 0
    while i < len(lines):
        start = lines[i][0]
        fields: list[str | None] = []
        bad = False
        buf = ""
        quoted = False
        in_quotes = False
        field_start = True
        while True:
            text = lines[i][1]
            j = 0
            while j < len(text):
                ch = text[j]
                if in_quotes:
                    if ch == '"':
                        if j + 1 < len(text) and text[j + 1] == '"':
                            buf += '"'
                            j += 1
                        else:
                            in_quotes = False
                    else:
                        buf += ch
                elif ch == ",":
                    fields.append(buf if (quoted or buf) else None)
                    buf, quoted, field_start = "", False, True
                elif ch == '"' and field_start:
                    quoted = in_quotes = True
                    field_start = False
                else:
                    if ch == '"' or quoted:
                        bad = True
                    buf += ch
                    field_start = False
                j += 1
            i += 1
            if in_quotes and i < len(lines):
                buf += "\n"
                continue
            if in_quotes:
                bad = True
            break
        fields.append(buf if (quoted or buf) else None)
        yield start, (None if bad else fields)


def parse_file(lines: list[tuple[int, str]]):
    """(records, malformed line numbers) of one file's (line_no, line) pairs."""
    cleaned = []
    for no, line in sorted(lines):
        if line.endswith("\r"):
            line = line[:-1]
        if no == 1 and line.startswith("\ufeff"):
            line = line[1:]
        cleaned.append((no, line))
    header = cleaned[0][1].split(",")
    good, bad = {}, set()
    for start, fields in _records(cleaned[1:]):
        if fields is None or len(fields) != len(header):
            bad.add(start)
        else:
            row = dict(zip(header, fields))
            good[start] = tuple(row.get(c) for c in STANDARD)
    return good, bad
