"""Find licence notices in texts by their likeness to known templates.

Words are compared in lower case and without punctuation. A passage of a text is like a template
by the Dice coefficient of their sets of word pairs. The sizes of the two sets bound what the
coefficient can reach, so a template is tried only where a passage of its length holds enough of
its word pairs, and never in a text that is too short for it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.hashing import Words
from canopy.llm.tokens import batches_of_text

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {
    "GPL-2.0": ("General Public License", "2", "2, June 1991"), "GPL-3.0": ("General Public License", "3", "3, 29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "2.1, February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "3, 29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "3, 19 November 2007"),
}
_GNU_HEADER = (
    "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
    "the Free Software Foundation"
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal {} the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software"
)
# Identifiers that files name in a tag.
_TAGS = (
    "0BSD AFL-3.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause "
    "BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-2.0-only "
    "GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 "
    "LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL NCSA OFL-1.1 PostgreSQL Python-2.0 Unlicense WTFPL Zlib"
).split()

# Notices by which works name their licence, and how licence texts begin, by SPDX identifier
# where there is one.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "Apache-2.0 text": "Apache License Version 2.0, January 2004",
    "MIT": "Released under the MIT License.",
    "MIT line": "Licensed under the MIT License.",
    "MIT text": _MIT.format("in"),
    "MIT-0 text": (
        _MIT.format("in") + ", and to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED \"AS IS\""
    ),
    "NCSA text": _MIT.format("with"),
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "BSD-3-Clause text": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "BSD-4-Clause text": (
        "All advertising materials mentioning features or use of this software must display the following acknowledgement"
    ),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "0BSD text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."
    ),
    "HPND text": (
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without "
        "fee is hereby granted, provided that the above copyright notice appear in all copies and that both that "
        "copyright notice and this permission notice appear in supporting documentation"
    ),
    "PostgreSQL text": (
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without "
        "fee, and without a written agreement is hereby granted, provided that the above copyright notice and this "
        "paragraph and the following two paragraphs appear in all copies."
    ),
    "Unlicense text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."
    ),
    "Zlib text": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software."
    ),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "BSL-1.0 text": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software"
    ),
    **{name: f"This work is licensed under the GNU {title}, version {v}." for name, (title, v, _) in _GNU.items()},
    **{f"{name} text": f"GNU {title} Version {dated}" for name, (title, _, dated) in _GNU.items()},
    "GPL header": _GNU_HEADER.format("This program", "General Public"),
    "LGPL header": _GNU_HEADER.format("This library", "Lesser General Public"),
    "LGPL program header": _GNU_HEADER.format("This program", "Lesser General Public"),
    "LGPL-2.0 header": _GNU_HEADER.format("This library", "Library General Public"),
    "AGPL header": _GNU_HEADER.format("This program", "Affero General Public"),
    "GFDL header": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-1.1 header": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
        "use this file except in compliance with the License."
    ),
    "CDDL header": (
        "The contents of this file are subject to the terms of the Common Development and Distribution License (the "
        "\"License\"). You may not use this file except in compliance with the License."
    ),
    "EPL-1.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution"
    ),
    "EPL-2.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at"
    ),
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Perl": "you can redistribute it and/or modify it under the same terms as Perl itself",
    **{f"CC-{c}-{v}": f"Licensed under CC {c} {v}." for v in ("4.0", "3.0") for c in _CREATIVE_COMMONS},
    **{
        f"CC-{c}-{v} text": f"This work is licensed under a Creative Commons {name} {v} {area} License."
        for v, area in (("4.0", "International"), ("3.0", "Unported")) for c, name in _CREATIVE_COMMONS.items()
    },
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    **{f"{name} tag": f"SPDX-License-Identifier: {name}" for name in _TAGS},
    "reserved": "All rights reserved.",
}


class Scanner:
    """Finds passages like the templates in columns of texts."""

    def __init__(self, templates: Mapping[str, str], least: float):
        self.names, self.least = list(templates), least
        words = Words(pa.array(list(templates.values())), lower=True, plain=True)
        self.lengths = np.diff(words.offsets)
        if (self.lengths < 2).any():
            raise ValueError("a template needs two words or more")
        pairs = words.windows(2)
        self.pairs = [np.unique(pairs[a: b - 1]) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
        self.all = np.unique(np.concatenate(self.pairs))

    def find(self, texts: pa.Array) -> list[list[tuple[str, float, int, int]]]:
        """For each text ``(licence, dice, first word, words)`` of the passages found, in order.
        Of passages that overlap, the one most like its template stays, then the longer one."""
        words = Words(texts, lower=True, plain=True)
        pairs = words.windows(2)
        known = np.minimum(np.searchsorted(self.all, pairs), len(self.all) - 1)
        hits = np.flatnonzero(self.all[known] == pairs)
        text = np.searchsorted(words.offsets, hits, "right") - 1
        inside = hits + 1 < words.offsets[text + 1]
        hits, text = hits[inside], text[inside]
        found: list[list] = [[] for _ in range(len(words))]
        for name, length, own in zip(self.names, self.lengths, self.pairs):
            mine = np.isin(pairs[hits], own)
            at, row = hits[mine], text[mine]
            # 2 * common >= least * (both sizes), and a passage has at least the common pairs.
            need = int(np.ceil(self.least * len(own) / (2 - self.least) - 1e-9))
            if len(at) < need:
                continue
            last = len(at) - need + 1
            near = (at[need - 1:] - at[:last] < length - 1) & (row[need - 1:] == row[:last])
            for i in np.flatnonzero(near):
                end = min(at[i] + length, words.offsets[row[i] + 1])
                passage = np.unique(pairs[at[i]: end - 1])
                dice = 2 * np.isin(passage, own, assume_unique=True).sum() / (len(passage) + len(own))
                if dice >= self.least:
                    found[row[i]].append((float(dice), int(end - at[i]), int(at[i] - words.offsets[row[i]]), name))
        return [self._apart(f) for f in found]

    @staticmethod
    def _apart(found: list) -> list[tuple[str, float, int, int]]:
        kept: list[tuple[str, float, int, int]] = []
        for dice, length, start, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if all(start + length <= s or s + n <= start for _, _, s, n in kept):
                kept.append((name, dice, start, length))
        return sorted(kept, key=lambda k: k[2])


def scan_licences(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id`` and ``notices``, an array of ``(licence, dice, first_word,
    words)`` for the passages with a Dice coefficient of ``least`` or more.

    A passage has as many words as the template, or what is left of the text. The array is empty
    where nothing is found, and for null and empty texts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, least)
        names = ("licence", "dice", "first_word", "words")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.float64(), pa.int64(), pa.int64())))))
        for batch in batches:
            for part in batches_of_text(batch):
                rows = [[dict(zip(names, n)) for n in found] for found in scanner.find(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind)], ["doc_id", "notices"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, "doc_id long, notices array<struct<licence: string, dice: double, first_word: long, words: long>>"
    )
