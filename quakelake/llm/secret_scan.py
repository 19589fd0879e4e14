"""Secrets in texts, by their form and by the names they are assigned to.

Some secrets show by form alone: a value right after a word like ``password``, access
key ids, long hexadecimal numbers.  For the others a text is read as source code or
configuration.  The lexer finds names, string literals and operators in any language that
writes ``name = "value"``, ``name: value`` or ``"name" => "value"``; constants are followed to
the names they end up in, across ``+`` and through other constants, whatever the order of
the lines.  A literal counts as a secret if a sensitive name receives it and it looks
like a key rather than a word, a path or a placeholder.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")

_VALUE = r"[A-Za-z0-9+/_.=-]"
_BY_FORM = (
    ("assign", re.compile(rf"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE}+)""")),
    ("access", re.compile(r"AKIA[A-Z0-9]{14,}")),
    ("hex", re.compile(r"[0-9a-f]{16,}")),
)
_LEAST_VALUE = 12

#: Parts of names that receive secrets, as they appear after a name is split into words.
_SENSITIVE = frozenset(
    ("password", "passwd", "passphrase", "pwd", "secret", "secrets", "token", "credential", "credentials", "apikey", "authtoken", "privatekey", "accesskey")
)
#: Words that make a key a secret one, in front of ``key``.
_KEY_OF = frozenset(("api", "access", "auth", "private", "secret", "signing", "encryption", "master", "service", "account", "storage", "shared"))
_MAY_MATTER = re.compile(r"(?ai)pass|pwd|secret|token|credential|key")
_ASSIGNS = re.compile(r"[:=]")
_PLACEHOLDER = re.compile(r"(?ai)example|changeme|placeholder|your[_-]|dummy|xxxx|<|\$\{|\{\{|%\(|\s")

_LEXEME = re.compile(
    r"""
      "(?P<double>(?:[^"\\\n]|\\.)*)"
    | '(?P<single>(?:[^'\\\n]|\\.)*)'
    | (?P<name>[A-Za-z_$@][\w$-]*(?:\.[A-Za-z_][\w-]*)*)
    | (?P<assign>:=|=>|=(?!=)|:(?!:))
    | (?P<join>\+)
    | (?P<bare>[A-Za-z0-9/_.=-]+)
    | (?P<line>\n)
    | (?P<other>[^\s])
    """,
    re.VERBOSE | re.ASCII,
)
_BARE = re.compile(r"[A-Za-z0-9/_.=-]+", re.ASCII)
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Span(NamedTuple):
    kind: str
    start: int  # in code points
    end: int
    by_form: bool


def by_form(text: str) -> list[Span]:
    """Secrets that show without reading the text as code."""
    found = []
    for kind, pattern in _BY_FORM:
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[1]) >= _LEAST_VALUE:
                found.append(Span(kind, match.start(), match.end(), True))
    return found


def sensitive(name: str) -> bool:
    """Whether a name such as ``dbPassword`` or ``AWS_SECRET_KEY`` holds secrets."""
    words = [w.lower() for w in _WORDS.findall(name)]
    pairs = zip(words, words[1:], strict=False)
    return any(w in _SENSITIVE for w in words) or any(b in ("key", "keys") and a in _KEY_OF for a, b in pairs)


def key_like(literal: str, quoted: bool = True) -> bool:
    """Whether a literal looks made by a machine: long enough, of varied
    characters of several sorts, and no placeholder.  Without quotes it must also have
    digits, as it may be a name."""
    if len(literal) < _LEAST_VALUE or _PLACEHOLDER.search(literal):
        return False
    sorts = sum(any(test(c) for c in literal) for test in (str.islower, str.isupper, str.isdigit))
    spread = -sum(n / len(literal) * log2(n / len(literal)) for n in Counter(literal).values())
    return sorts >= 2 and spread >= 3.0 and (quoted or sum(map(str.isdigit, literal)) >= 2)


class Part(NamedTuple):
    """A piece of an assigned value: a quoted literal, or a name that is either a
    constant or, in configuration, the value itself."""

    start: int
    end: int
    name: str | None


def assignments(text: str) -> list[tuple[str, list[Part]]]:
    """(name, parts of its value) for every assignment in ``text``."""
    found, lexemes, i = [], list(_LEXEME.finditer(text)), 0
    while i + 2 < len(lexemes):
        target = lexemes[i]
        if lexemes[i + 1].lastgroup != "assign" or target.lastgroup not in ("name", "double", "single"):
            i += 1
            continue
        parts, i = [], i + 2
        while i < len(lexemes) and (value := lexemes[i]).lastgroup in ("double", "single", "name", "bare"):
            i += 1
            if value.lastgroup in ("double", "single"):
                parts.append(Part(*value.span(value.lastgroup), None))
            else:
                run = _BARE.match(text, value.start())
                end = max(value.end(), run.end() if run else 0)
                while i < len(lexemes) and lexemes[i].start() < end:
                    i += 1
                if text[end : end + 1] != "(":  # not a call
                    parts.append(Part(value.start(), end, text[value.start() : end]))
            if i >= len(lexemes) or lexemes[i].lastgroup != "join":
                break
            i += 1
        if parts:
            found.append((target[target.lastgroup], parts))
    return found


def _plain(name: str) -> str:
    """A constant's own name, without what it belongs to."""
    return name.rpartition(".")[2].lstrip("$@")


def by_name(text: str) -> list[Span]:
    """Literals that sensitive names receive, directly or through constants."""
    if not (_MAY_MATTER.search(text) and _ASSIGNS.search(text)):
        return []
    pairs = assignments(text)
    constants = {_plain(name): parts for name, parts in pairs}

    def literals(parts: list[Part]) -> Iterator[Part]:
        waiting, seen = parts[::-1], set()
        while waiting:
            part = waiting.pop()
            name = None if part.name is None else _plain(part.name)
            if name not in constants:
                yield part
            elif name not in seen:
                seen.add(name)
                waiting += constants[name][::-1]

    found = set()
    for name, parts in pairs:
        if sensitive(name):
            value = list(literals(parts))
            if key_like("".join(text[p.start : p.end] for p in value), all(p.name is None for p in value)):
                found |= {(p.start, p.end) for p in value if p.end > p.start}
    return [Span("assign", a, b, False) for a, b in sorted(found)]


def secret_spans(text: str | None) -> list[Span]:
    """All secrets of a text by start, then kind.  Of what names reveal, only
    literals are added that no secret found by form covers."""
    text = text or ""
    found = by_form(text)
    found += [s for s in by_name(text) if not any(f.start <= s.start and s.end <= f.end for f in found)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scanned(documents: DataFrame) -> DataFrame:
    """Per document: doc_id and ``secrets``, its spans in order with kind, start and end
    (code points, end exclusive) and whether their form alone gives them away.  A null
    or empty text has none; equal rows come back once each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_form", pa.bool_())])
        for batch in batches:
            found = [[s._asdict() for s in secret_spans(text.as_py())] for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], names=["doc_id", "secrets"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long, by_form: boolean>>"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)
