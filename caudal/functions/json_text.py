"""Values of JSON records as the text that stands in the body."""

from __future__ import annotations

import json
import re

_SPACE = re.compile(r"[ \t\n\r]*")
_value_at = json.JSONDecoder().raw_decode


def values_as_text(body: str) -> str:
    """A JSON array of objects in which every value but strings and null is a string that
    holds the value as written (``1.10``, ``1e3``, ``{"a": [ 1 ]}``).

    Values are cut out of the body by their position. Elements that are not objects stay
    as they are, and so does a text that Python's decoder refuses.
    """
    skip = lambda at: _SPACE.match(body, at).end()
    out, copied = [], 0
    try:
        at = skip(skip(0) + 1)
        while body[at] != "]":
            if body[at] != "{":
                at = _value_at(body, at)[1]
            else:
                at = skip(at + 1)
                while body[at] != "}":
                    start = skip(skip(_value_at(body, at)[1]) + 1)  # behind the key and its colon
                    end = _value_at(body, start)[1]
                    if body[start] != '"' and body[start] != "n":
                        out += [body[copied:start], json.dumps(body[start:end], ensure_ascii=False)]
                        copied = end
                    at = skip(end)
                    if body[at] == ",":
                        at = skip(at + 1)
                at += 1
            at = skip(at)
            if body[at] == ",":
                at = skip(at + 1)
    except (ValueError, IndexError, RecursionError):
        return body
    return "".join(out) + body[copied:]
