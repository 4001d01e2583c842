"""Licence recognition: known sentences become identifiers, and ordered rules over them name licences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts of public licences; * stands for a name.  The steps of a rule must follow each other, other
# sentences allowed between them, and a licence identifier among them stands for a grant that names it.
# Longer rules go first.
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
)
TITLES = {
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
}
RULES = [
    *((name, (title, "How to Apply These Terms to Your New *", f"{name}-or-later")) for name, title in TITLES.items()),
    *(("BSD-3-Clause", (*BSD, end)) for end in (
        "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "Neither the name of * nor the names of * contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "The name of * may not be used to endorse or promote products derived from this software without specific prior written permission.",
        "The names of * may not be used to endorse or promote products derived from this software without specific prior written permission.")),
    ("BSD-2-Clause", BSD),
    ("Apache-2.0", (
        "Apache-2.0", "You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.")),
    ("MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")),
    ("Zlib", (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
        "This notice may not be removed or altered from any source distribution.")),
    *(("ISC", (f"Permission to use, copy, modify, {word} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",)) for word in ("and/or", "and")),
    ("BSL-1.0", ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",)),
    ("Unlicense", ("This is free and unencumbered software released into the public domain.",)),
    ("CC0-1.0", ("This work is dedicated to the public domain under the CC0 1.0 Universal public domain dedication.",)),
    *((name, (title,)) for name, title in TITLES.items()),
    ("Apache-2.0", ("Apache License Version 2.0, January 2004",)),
    ("MPL-2.0", ("Mozilla Public License Version 2.0",)),
    ("EPL-1.0", ("Eclipse Public License - v 1.0",)),
    ("EPL-2.0", ("Eclipse Public License - v 2.0",)),
]


def _spaced(pattern: str) -> re.Pattern:
    """A pattern in which a space is any gap between two words of a sentence, and ~ the same or nothing."""
    gap = r"(?:(?![.;:!?][\"')]*\s|\n[^\w\n]*\n)[\W_]){1,40}"
    return re.compile(pattern.replace("~", f"(?:{gap})?").replace(" ", gap), re.IGNORECASE)


# "Licensed under the terms of the ...", and what else grants a licence by its name.
GRANT = _spaced(
    r"\b(?:(?:is free software[:;,]?\s+(?:[^\w\n]*\n[^\w\n]*)?you (?:can|may) )?redistribute(?: it)? and(?: or)? modify(?: it| this \w+)?"
    r"|(?:re)?licen[cs]ed|released|(?:re)?distributed|published|provided|offered|available|covered|governed|subject)"
    r" (?:under|by|to) (?:(?:the )?(?:terms|conditions)(?: and conditions)? of )?(?:(?:both|either)(?: of)? )?(?:the |an? )?"
    r"|\bSPDX-License-Identifier:\s*\(?")
DENIED = re.compile(r"(?i)\b(?:not|never|isn't|no longer)\s+(?:be\s+|been\s+)?$")
AND = _spaced(r" (?:and(?: or)?|or) (?:under )?(?:(?:the )?terms of )?(?:the |an? )?")
LICENCE = "(?: software)?(?: public)?(?: licen[cs]e)?"
NUMBER = r"(?:~(?:version|v\.?)?\s*{}\b(?:\.0\b)?)"
# Names of licences; {} in an identifier takes the version.
NAMES = [(name, _spaced(pattern)) for name, pattern in (
    ("Apache-2.0", rf"apache{LICENCE}{NUMBER.format('2')}{LICENCE}"),
    ("MIT", r"(?:mit|expat)(?: x11)?(?: licen[cs]e\b|(?=\s*(?:$|\n|[^\w\s]|(?:or|and)\b)))"),
    ("BSD-2-Clause", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?\b"),
    ("BSD-3-Clause", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?\b"),
    ("ISC", r"isc(?: licen[cs]e\b|(?=\s*(?:$|\n|[^\w\s])))"),
    ("Zlib", r"zlib(?: licen[cs]e)?\b"),
    ("BSL-1.0", r"(?:boost software licen[cs]e|bsl)(?:~(?:version|v)?~1\.0)?\b"),
    ("Unlicense", r"unlicense\b"),
    ("CC0-1.0", r"(?:creative commons )?cc0(?: 1\.0)?(?: universal)?\b"),
    ("MPL-{}", r"(?:mozilla public licen[cs]e|mpl)~(?:version|v\.?)?\s*(?P<major>[12])\.?(?P<minor>[01])?\b"),
    ("EPL-{}", r"(?:eclipse public licen[cs]e|epl)~(?:version|v\.?)?\s*(?P<major>[12])\.?(?P<minor>0)?\b"),
)]
GNU = _spaced(
    r"(?:(?:version|v)~(?P<first>[123](?:\.[01])?)(?P<first_later> or(?: at your option)?(?: any)? later(?: version)?)? of the )?"
    r"(?:gnu )?(?:(?P<kind>lesser|library|affero)(?: gnu)? )?(?:general public licen[cs]e|(?P<short>[la]?gpl)(?=v?\d|\b))(?: (?P<also>[la]?gpl)\b)?"
    r"(?: as published by the free software foundation)?"
    r"(?:[;,]?~(?:either )?(?:version|v\.?)?~(?P<number>[123](?:\.[01])?)\b(?: of the (?:gnu )?(?:\w+ )?(?:general public )?licen[cs]e)?)?"
    r"(?: only\b| as published by the free software foundation)?"
    r"(?P<later>\+|[;,]?~or(?: at your option)?(?: any)? (?:later|newer)\b(?: version)?)?")
CREATIVE = _spaced(
    r"(?:creative commons|cc) (?:attribution|by)(?P<nc> non~commercial| nc)?(?P<sa> share~alike| sa)?(?P<nd> no~deriv\w*| nd)?"
    r"(?: licen[cs]e)?(?:~(?:version|v)?~(?P<number>[1-4]\.[05]))(?: (?:international|unported|generic))?(?:(?: public)? licen[cs]e)?\b")
OLDEST = {"GPL": "1.0", "LGPL": "2.0", "AGPL": "1.0"}  # a grant without a version is for any of them

# Every known sentence has one of these, so other texts need no look-up.
ANCHOR = re.compile(r"(?i)licen[cs]e|copyright|permission|redistribut|public domain|\bunder\b.{0,80}(?:\b[la]?gpl|\bmit\b|\bcc\b|apache|bsd|mpl|epl)")
WORD = re.compile(r"[a-z0-9]+")
# A sentence ends at its punctuation before white space; a line end may end it or break it.
PIECE_END = re.compile(r"[.;:!?]+[\"')]*(?=\s|$)|\n")


def normalised(sentence: str) -> str:
    return " ".join(WORD.findall(sentence.lower()))


GRANTED = {"Apache-2.0", *(f"{name}-or-later" for name in TITLES)}  # identifiers among the steps


def _steps(texts: tuple[str, ...]) -> tuple[str, ...]:
    """The sentences of a rule, cut where the sentences of a text are cut; identifiers stay."""
    cut = [[t] if t in GRANTED else [" * ".join(map(normalised, x.split("*"))).strip() for x in PIECE_END.split(t)] for t in texts]
    return tuple(step for steps in cut for step in steps if step)


STEPS = [(licence, _steps(texts)) for licence, texts in RULES]
KNOWN = {step for _, steps in STEPS for step in steps} - GRANTED
NAMED = [(step, re.compile(re.escape(step).replace(r"\*", "[a-z0-9 ]{1,200}?"))) for step in sorted(KNOWN) if "*" in step]
NAMED_STARTS = tuple(step[: step.index("*")] for step, _ in NAMED)
LONGEST = max(map(len, KNOWN)) + 200


def _known(sentence: str) -> str | None:
    if sentence in KNOWN:
        return sentence
    if sentence.startswith(NAMED_STARTS):
        return next((step for step, pattern in NAMED if pattern.fullmatch(sentence)), None)
    return None


def _licence_at(text: str, at: int) -> tuple[str, int] | None:
    """The licence whose name starts at a place, and where the name ends."""
    if found := GNU.match(text, at):
        kind = {"lesser": "LGPL", "library": "LGPL", "affero": "AGPL"}.get((found["kind"] or "").lower()) or (found["short"] or "GPL").upper()
        number, later = found["number"] or found["first"], found["later"] or found["first_later"]
        if not number:
            number, later = OLDEST[kind], True
        return f"{kind}-{number if '.' in number else number + '.0'}{'-or-later' if later else ''}", found.end()
    if found := CREATIVE.match(text, at):
        parts = "".join(f"-{x.upper()}" for x in ("nc", "sa", "nd") if found[x])
        return f"CC-BY{parts}-{found['number']}", found.end()
    for name, pattern in NAMES:
        if found := pattern.match(text, at):
            return (name.format(f"{found['major']}.{found['minor'] or 0}") if "{}" in name else name), found.end()
    return None


def grants_found(text: str) -> list[tuple[int, int, str]]:
    """Start, end and licence of every grant that names its licence; one grant may name several."""
    found = []
    for grant in GRANT.finditer(text):
        at = grant.end()
        if DENIED.search(text, max(0, grant.start() - 20), grant.start()):
            continue
        begin = max((m.end() for m in PIECE_END.finditer(text, max(0, grant.start() - 500), grant.start())), default=max(0, grant.start() - 500))
        begin += len(text[begin : grant.start()]) - len(text[begin : grant.start()].lstrip())
        while named := _licence_at(text, at):
            found.append((begin, named[1], named[0]))
            more = AND.match(text, named[1])
            if not more:
                break
            at = more.end()
    return found


def sentences_found(text: str) -> list[tuple[int, int, str]]:
    """Start, end and identifier of the known sentences and grants in a text, in order.

    A sentence may run over several lines, and may follow a line without punctuation.
    """
    found, open_lines, start = grants_found(text), [], 0
    for stop, after in [*((m.start(), m.end()) for m in PIECE_END.finditer(text)), (len(text), len(text))]:
        piece = normalised(text[start:stop])
        if piece:
            open_lines.append((start + len(text[start:stop]) - len(text[start:stop].lstrip()), piece))
            joined = ""
            for begin, line in reversed(open_lines):
                joined = f"{line} {joined}".rstrip()
                if len(joined) > LONGEST:
                    break
                if known := _known(joined):
                    found.append((begin, stop, known))
                    break
        if not piece or text[stop:after] != "\n":
            open_lines = []
        start = after
    return sorted(found, key=lambda s: s[:2])


def licences_in(text: str | None) -> list[tuple[str, int, int]]:
    """The licences stated in a text with the characters from the first to the last sentence of each.

    Every known sentence counts for one statement; a null or empty text states none.
    """
    if not text or not ANCHOR.search(text):
        return []
    rest, stated = sentences_found(text), []
    for licence, steps in STEPS if rest else []:
        used, open_steps, begun = set(), [], 0
        for k, (_, _, name) in enumerate(rest):
            if name == steps[begun]:
                open_steps.append(k)
                begun += 1
                if begun == len(steps):
                    stated.append((licence, rest[open_steps[0]][0], rest[k][1]))
                    used.update(open_steps)
                    open_steps, begun = [], 0
        rest = [sentence for k, sentence in enumerate(rest) if k not in used]
    stated += [(name, begin, end) for begin, end, name in rest if name not in KNOWN]
    return sorted(stated, key=lambda s: s[1:])


def licence_column(text: str | Column) -> Column:
    """An array of (licence, start, end) for a text column."""

    @F.pandas_udf("array<struct<licence: string, start: long, end: long>>")
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(
                [[{"licence": x, "start": a, "end": b} for x, a, b in licences_in(t)] for t in texts], dtype=object)

    return scan(text)
