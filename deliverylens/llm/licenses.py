"""Find licence statements in documents by the sentences that make them up.

A text is cut into sentences, and each is normalised and looked up in a table of known
licence sentences. The identifiers found, in order, are then matched against rules: a
rule names a licence and the sequence of sentences that states it. Sentences that say
something of a subject, such as "Foo is released under the MIT License", are known for
any subject. SPDX lines name their licences themselves.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Known licence sentences by identifier; * stands for one to eight words, such as names and years.
SENTENCES = {
    "copyright": ["Copyright *", "Copyright (c) *", "(c) Copyright *"],
    "rights-reserved": ["All rights reserved"],
    "mit-named": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License",
                  "Distributed under the MIT License", "This software is released under the MIT License", "MIT License", "The MIT License (MIT)"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
                  " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use,"
                  " copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom"
                  " the Software is furnished to do so, subject to the following conditions"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "apache-named": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0",
                     "This project is licensed under the Apache License 2.0", "Apache License, Version 2.0"],
    "apache-notice": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at"],
    "gpl3-named": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3",
                   "GNU General Public License, version 3", "Licensed under the GPLv3"],
    "gpl2-named": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License, version 2",
                   "Licensed under the GPLv2"],
    "gpl-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
                 " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "gpl-hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
                 " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
                  " conditions are met"],
    "bsd-named": ["Licensed under the BSD 3-Clause License", "Released under the BSD License"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc0": ["Released under CC0 1.0", "This work is dedicated to the public domain"],
}

# Licence, the sentences that state it in this order, and how many other sentences may stand between two of them.
RULES = [
    ("MIT", ("mit-grant", "mit-condition"), 1),
    ("MIT", ("mit-named",), 0),
    ("Apache-2.0", ("apache-notice", "apache-copy"), 1),
    ("Apache-2.0", ("apache-notice",), 0),
    ("Apache-2.0", ("apache-named",), 0),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope"), 1),
    ("GPL-3.0-or-later", ("gpl-free",), 0),
    ("GPL-3.0-only", ("gpl3-named",), 0),
    ("GPL-2.0-only", ("gpl2-named",), 0),
    ("BSD", ("bsd-grant",), 0),
    ("BSD", ("bsd-named",), 0),
    ("CC-BY-4.0", ("cc-by",), 0),
    ("CC-BY-SA-4.0", ("cc-by-sa",), 0),
    ("CC-BY-NC-4.0", ("cc-by-nc",), 0),
    ("CC0-1.0", ("cc0",), 0),
    ("all-rights-reserved", ("copyright", "rights-reserved"), 1),
    ("all-rights-reserved", ("rights-reserved",), 0),
]

# What licences are called in sentences such as "Released under the ...".
NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License", "MIT (Expat) License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0 License", "Apache License, Version 2"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0 License", "MPLv2"],
    "ISC": ["ISC License", "ISC"],
    "Unlicense": ["Unlicense", "Unlicense License"],
    "BSD": ["BSD License", "BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License v2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _short, _long, _versions in (("GPL", "General Public License", "23"), ("LGPL", "Lesser General Public License", ("2.1", "3")), ("AGPL", "Affero General Public License", "3")):
    NAMES[_short] = [_short, f"GNU {_short}", f"GNU {_long}"]
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        _said = [f"{name}{sign}{v}" for name in NAMES[_short] for v in {_v, _full} for sign in (" ", " v", "v", " version ", "-")]
        NAMES[f"{_short}-{_full}-only"] = [*_said, *(f"{x} only" for x in _said)]
        NAMES[f"{_short}-{_full}-or-later"] = [f"{x} {later}" for x in _said for later in ("or later", "or any later version", "or (at your option) any later version", "or newer")]
        _free = f"free software: you can redistribute it and/or modify it under the terms of the GNU {_long}"
        _by = "as published by the Free Software Foundation"
        # The standard headers; any program or library may be their subject.
        SENTENCES[f"{_short}-{_full}-or-later header"] = [f"{_free} {_by}, either version {_v} of the License, or (at your option) any later version"]
        SENTENCES[f"{_short}-{_full}-only header"] = [f"{_free} {x} {_by}" for x in (f"version {_v}", f"version {_v} only", f", version {_full},")] + [
            f"{_free} {_by}, version {_v}", f"{_free} {_by}, version {_v} of the License", f"{_free} {_by}, either version {_v} of the License"]
        RULES += [(f"{_short}-{_full}-{x}", (f"{_short}-{_full}-{x} header", *more), 1) for x in ("or-later", "only") for more in (("gpl-hope",), ("lgpl-hope",), ("agpl-hope",), ())]

for _kind, _object in (("lgpl", "library"), ("agpl", "software")):
    SENTENCES[f"{_kind}-hope"] = [SENTENCES["gpl-hope"][0].replace("This program", f"This {_object}")]

SENTENCES |= {
    "mpl2-header": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "isc-grant": [f"Permission to use, copy, modify, {x} distribute this software for any purpose with or without fee is hereby granted, provided that"
                  " the above copyright notice and this permission notice appear in all copies" for x in ("and/or", "and")],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "unlicense-grant": ["free and unencumbered software released into the public domain"],
    "boost-named": ["Distributed under the Boost Software License, Version 1.0"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
                   " in the documentation and/or other materials provided with the distribution"],
    "bsd-endorse": [f"Neither the name of {owner} nor the names of its contributors may be used to endorse or promote products derived from this"
                    " software without specific prior written permission" for owner in ("the copyright holder", "the copyright owner", "the University", "the author")],
    # The titles of whole licence texts.
    "apache-title": ["Apache License Version 2.0, January 2004"],
    "mpl2-title": ["Mozilla Public License Version 2.0"],
    "gpl2-title": ["GNU General Public License Version 2, June 1991"],
    "gpl3-title": ["GNU General Public License Version 3, 29 June 2007"],
    "lgpl2-title": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "lgpl3-title": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "agpl3-title": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "eclipse-header": ["made available under the terms of the Eclipse Public License 2.0 which is available at"],
}
RULES += [("MPL-2.0", ("mpl2-header",), 0), ("ISC", ("isc-grant",), 0), ("0BSD", ("0bsd-grant",), 0), ("Unlicense", ("unlicense-grant",), 0),
          ("BSL-1.0", ("boost-named",), 0), ("EPL-2.0", ("eclipse-header",), 0),
          ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), 1), ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary"), 1),
          ("Apache-2.0", ("apache-title",), 0), ("MPL-2.0", ("mpl2-title",), 0), ("GPL-2.0-only", ("gpl2-title",), 0), ("GPL-3.0-only", ("gpl3-title",), 0),
          ("LGPL-2.1-only", ("lgpl2-title",), 0), ("LGPL-3.0-only", ("lgpl3-title",), 0), ("AGPL-3.0-only", ("agpl3-title",), 0)]

_VERBS = ("released", "licensed", "distributed", "available", "made available", "provided", "published", "open source")
for _license, _names in NAMES.items():
    SENTENCES[f"{_license} stated"] = [f"{start} {name}" for name in _names for start in (
        "License:", *(f"{verb} under {the}" for verb in _VERBS for the in ("", "a", "an", "the", "the terms of the")))]
    RULES.append((_license, (f"{_license} stated",), 0))

# A sentence with one of these before its verb states nothing.
_DOUBTS = frozenset("if whether unless when until once no not none nothing neither which what".split())
# Nor does "Code released under ..." after one of these: it tells of the past or of plans.
_TOLD = _DOUBTS | frozenset("was were be been being has had".split())
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)", re.IGNORECASE)
_TERM = re.compile(r"[\s()]*([A-Za-z0-9][\w.+:-]*)[ \t)]*")
_GNU = re.compile(r"((?:A|L)?GPL-\d\.\d)(\+?)", re.IGNORECASE)

FOUND = "array<struct<license:string,start:bigint,stop:bigint>>"

# Sentences end with a full stop, colon or the like before a blank, and with their line.
_PIECE = re.compile(r"\S[^\n]*?(?:[.!?;:](?=\s)|$)", re.MULTILINE)
_WORD = re.compile(r"\w+")


def normalised(sentence: str) -> tuple[str, ...]:
    """The lower-cased words and numbers of a sentence, without signs."""
    return tuple(_WORD.findall(sentence.lower()))


def spdx(text: str) -> list[tuple[str, int, int]]:
    """Licences named by SPDX lines, each with the range of its line up to the end of the expression."""
    found = []
    for line in _SPDX.finditer(text):
        names, at, stop, joint = [], line.start(1), line.start(1), "OR"
        while joint and (term := _TERM.match(text, at, line.end())):
            name = term[1]
            if old := _GNU.fullmatch(name):
                name = f"{old[1].upper()}-{'or-later' if old[2] else 'only'}"
            if joint == "WITH":
                names[-1] += f" WITH {name}"
            else:
                names.append(name)
            at, stop = term.end(), term.end(1)
            after = _TERM.match(text, at, line.end())
            joint = after[1].upper() if after and after[1].upper() in ("AND", "OR", "WITH") else None
            at = after.end() if after else at
        found += [(name, line.start(), stop) for name in names]
    return found


class Scanner:
    """Recognises licence sentences, and licences by their sequence."""

    def __init__(self, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, tuple[str, ...], int]] = RULES):
        self.whole: dict[tuple[str, ...], str] = {}
        self.begun: dict[str, list[tuple[tuple[str, ...], str]]] = defaultdict(list)
        for name, forms in sentences.items():
            for form in forms:
                words = normalised(form)
                if form.endswith("*"):
                    self.begun[words[0]].append((words, name))
                else:
                    self.whole.setdefault(words, name)
        # A sentence may be wrapped over lines: all its beginnings are worth reading on.
        self.openings = {words[:i] for words in self.whole for i in range(1, len(words))}
        self.rules = defaultdict(list)
        for license_, names, between in sorted(rules, key=lambda rule: -len(rule[1])):
            self.rules[names[0]].append((license_, names, between))

    def _named(self, words: tuple[str, ...]) -> str | None:
        """Identifier of a whole sentence, which may go on with "..., see LICENSE for details"."""
        return self.whole.get(words) or (self.whole.get(words[:words.index("see")]) if "see" in words else None)

    def _known(self, pieces: list[tuple[int, int, tuple[str, ...]]], i: int, words: tuple[str, ...]) -> tuple[str | None, int]:
        """The longest known sentence that begins with ``words`` of piece i, and its last piece."""
        name, last, j = self._named(words), i, i
        while words in self.openings and j + 1 < len(pieces):
            j += 1
            words += pieces[j][2]
            if longer := self._named(words):
                name, last = longer, j
        return name, last

    def sentences(self, text: str) -> list[tuple[str, int, int, int, int]]:
        """Known sentences in order: identifier, first and last piece, start and stop in the text."""
        pieces = [(m.start(), m.end(), words) for m in _PIECE.finditer(text) if (words := normalised(m[0]))]
        found, i = [], 0
        while i < len(pieces):
            start, _, words = pieces[i]
            name, last = self._known(pieces, i, words)
            if name is None:
                # Up to eight words may name the subject.
                for k, word in enumerate(words[1:9], 1):
                    if word in ("is", "are") and _DOUBTS.isdisjoint(words[:k]):
                        name, last = self._known(pieces, i, words[k + 1:])
                        break
                    if word in _VERBS and words[k + 1:k + 2] == ("under",) and _TOLD.isdisjoint(words[:k]):
                        name, last = self._known(pieces, i, words[k:])
                        break
            if name is None:
                first = words
                name = next((n for start_, n in self.begun.get(first[0], ())
                             if first[:len(start_)] == start_ and 1 <= len(first) - len(start_) <= 8), None)
            if name is not None:
                found.append((name, i, last, start, pieces[last][1]))
            i = last + 1
        return found

    def licenses(self, text: str | None) -> list[tuple[str, int, int]]:
        """Licences stated in a text, with the range of characters that states each."""
        known = self.sentences(text or "")
        found, i = [], 0
        while i < len(known):
            for license_, names, between in self.rules.get(known[i][0], ()):
                span = known[i:i + len(names)]
                near = all(b[1] - a[2] <= between + 1 for a, b in itertools.pairwise(span))
                if near and tuple(s[0] for s in span) == names:
                    found.append((license_, span[0][3], span[-1][4]))
                    i += len(names) - 1
                    break
            i += 1
        return sorted([*found, *spdx(text or "")], key=lambda statement: statement[1])


def licenses(text: Column) -> Column:
    """Licences stated in a text, in order, each with its range of characters.

    A null or empty text, and one without a known statement, give an empty array.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    @F.arrow_udf(FOUND)
    def scanned(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner()
        for batch in texts:
            yield pa.array([[{"license": name, "start": start, "stop": stop} for name, start, stop in scanner.licenses(one.as_py())]
                            for one in batch], kind)

    return scanned(text)
