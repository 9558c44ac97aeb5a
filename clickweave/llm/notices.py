"""Licence notices as projects write them, by SPDX identifier.

Two kinds are listed. A short notice names a licence and its version in at most eight words, so that
at the usual containment all of them must match and no neighbouring version is taken for it. A longer
one is a passage that only its licence has: from the header of source files, or from the full text.
"""

from __future__ import annotations

from collections.abc import Iterator

SHORTEST, LONGEST = 5, 8  # words of a short notice
VERBS = ("licensed", "released", "distributed", "available", "is")

# Identifier without version, the names in use, and the versions.
VERSIONED = (
    ("Apache", ("Apache License", "Apache Software License"), ("1.1", "2.0")),
    ("GPL", ("GNU General Public License", "GNU GPL", "GPL"), ("1.0", "2.0", "3.0")),
    ("LGPL", ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"), ("2.0", "2.1", "3.0")),
    ("AGPL", ("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("3.0",)),
    ("GFDL", ("GNU Free Documentation License", "GNU FDL", "GFDL"), ("1.1", "1.2", "1.3")),
    ("MPL", ("Mozilla Public License", "MPL"), ("1.0", "1.1", "2.0")),
    ("EPL", ("Eclipse Public License", "EPL"), ("1.0", "2.0")),
    ("CDDL", ("Common Development and Distribution License", "CDDL"), ("1.0", "1.1")),
    ("EUPL", ("European Union Public Licence", "EUPL"), ("1.1", "1.2")),
    ("BSL", ("Boost Software License",), ("1.0",)),
    ("OFL", ("SIL Open Font License",), ("1.0", "1.1")),
    ("Artistic", ("Artistic License",), ("1.0", "2.0")),
)
UNVERSIONED = (
    ("MIT", ("MIT License", "MIT Licence")),
    ("ISC", ("ISC License",)),
    ("Zlib", ("zlib License",)),
    ("BSD-2-Clause", ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License")),
    ("BSD-3-Clause", ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License")),
    ("Unlicense", ("Unlicense License",)),
)
CREATIVE_COMMONS = (
    ("BY", ("Attribution",)),
    ("BY-SA", ("Attribution-ShareAlike", "Attribution-Share Alike")),
    ("BY-ND", ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works")),
    ("BY-NC", ("Attribution-NonCommercial",)),
    ("BY-NC-SA", ("Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike")),
    ("BY-NC-ND", ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs")),
)

PASSAGES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GFDL-1.1", "GNU Free Documentation License Version 1.1, March 2000"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("EPL-1.0", "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM"),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM"),
    ("CDDL-1.0", "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0"),
    ("CDDL-1.1", "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.1"),
    ("OFL-1.1", "SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007"),
    # Every BSD licence opens with this sentence; what follows tells them apart.
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED"),
    ("BSD-3-Clause", "names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages"),
    ("BSL-1.0", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal CREATIVE COMMONS CORPORATION"),
)


def _versions(version: str) -> list[str]:
    """A version as it is written after a name: 3.0, 3, v3, v. 3, version 3."""
    numbers = dict.fromkeys((version, version.removesuffix(".0")))
    return [f"{before}{number}" for number in numbers for before in ("", "v", "v ", "version ")]


def _short(name: str, articles: tuple[str, ...] = ("the ",)) -> Iterator[str]:
    """Notices that end in ``name``: as much before it as ``SHORTEST`` needs and ``LONGEST`` allows."""
    for article in articles:
        words = f"under {article}{name}".lower().split()[-LONGEST:]
        for start in [[]] if len(words) >= SHORTEST else [[verb] for verb in VERBS]:
            if len(start + words) >= SHORTEST:
                yield " ".join(start + words)
    words = f"terms of the {name}".lower().split()
    if len(words) >= SHORTEST:
        yield " ".join(words[-min(LONGEST, max(SHORTEST, len(words) - 1)):])


def _gnu() -> Iterator[tuple[str, str]]:
    """The headers of the GNU licences, which name the version apart from the licence."""
    for kind, name, versions in (("GPL", "General", "123"), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")):
        for version in versions:
            spdx = f"{kind}-{version if '.' in version else version + '.0'}"
            yield spdx, f"under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License"
            yield spdx, f"terms of the GNU {name} Public License as published by the Free Software Foundation, version {version} of the License"
            yield spdx, f"under the terms of version {version} of the GNU {name} Public License"


def _creative_commons() -> Iterator[tuple[str, str]]:
    for code, names in CREATIVE_COMMONS:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            spdx = f"CC-{code}-{version}"
            for written in (f"CC {code} {version}", f"CC-{code} {version}", f"CC-{code}-{version}", *(f"Creative Commons {name} {version}" for name in names)):
                yield from ((spdx, text) for text in _short(written, articles=("", "a ", "the ")))
            place = {"3.0": " Unported", "4.0": " International"}.get(version, "")
            for name in names:
                yield spdx, f"{name} {version}{place} CREATIVE COMMONS CORPORATION IS"
                if version == "4.0":
                    yield spdx, f"Creative Commons {name} 4.0 International Public License"


def _all() -> Iterator[tuple[str, str]]:
    yield from PASSAGES
    yield from _gnu()
    yield from _creative_commons()
    for kind, names, versions in VERSIONED:
        for version in versions:
            for name in names:
                if name.startswith("GNU L") and (name.startswith("GNU Library") != (version == "2.0")) and "Public" in name:
                    continue  # the Library licence became the Lesser one with version 2.1
                for written in _versions(version):
                    yield from ((f"{kind}-{version}", text) for text in _short(f"{name} {written}"))
    for spdx, names in UNVERSIONED:
        for name in names:
            yield from ((spdx, text) for text in _short(name))


NOTICES = tuple(dict.fromkeys(_all()))
