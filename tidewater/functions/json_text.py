"""Editing valid JSON text in place: all values that stay keep their spelling, so none loses digits or turns into another."""

from __future__ import annotations

import json
import re
from typing import Optional

TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{},]', re.DOTALL)


def parts(text: str) -> list[str]:
    """The members of an object or the elements of an array, as written."""
    inner, depth, begin, found = text.strip()[1:-1], 0, 0, []
    for token in TOKEN.finditer(inner):
        if token[0] in ("[", "{"):
            depth += 1
        elif token[0] in ("]", "}"):
            depth -= 1
        elif token[0] == "," and depth == 0:
            found.append(inner[begin:token.start()])
            begin = token.end()
    return found + [inner[begin:]] if inner.strip() else []


def key_of(member: str) -> str:
    """The key of an object's member, with its escapes resolved."""
    return json.loads(TOKEN.match(member.lstrip())[0], strict=False)


def value_of(member: str) -> str:
    """The value of an object's member, as written."""
    member = member.lstrip()
    return member[TOKEN.match(member).end():].lstrip()[1:]


def edit_records(document: str, path: str, positions: set[int], clear: Optional[str] = None) -> str:
    """The document without the records at ``positions`` of the array ``path``, or with their key ``clear`` set to null.

    Of a repeated ``path`` the last array counts; earlier ones are left out.
    """
    members = parts(document)
    at = [i for i, m in enumerate(members) if key_of(m) == path]
    records = parts(value_of(members[at[-1]]))
    if clear is None:
        records = [r for i, r in enumerate(records) if i not in positions]
    else:
        for i in positions:
            fields = [f"{json.dumps(clear)}:null" if key_of(f) == clear else f for f in parts(records[i])]
            records[i] = "{" + ",".join(fields) + "}"
    members[at[-1]] = f"{json.dumps(path)}:[{','.join(records)}]"
    return "{" + ",".join(m for i, m in enumerate(members) if i not in at[:-1]) + "}"
