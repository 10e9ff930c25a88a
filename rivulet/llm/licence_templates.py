"""What licence notices say, by licence.

Licences are named by their SPDX identifier. A notice that leaves the version or
the variant open gives the name of the family, such as ``GPL`` or ``BSD``.
Every version of a licence has the same forms of notice, so that a text is
nearest to the version it names.
"""

from __future__ import annotations

#: Words that mean the same in a notice.
SAME_WORDS = {
    "an": "a",
    "available": "licensed",
    "derivs": "derivatives",
    "distributed": "licensed",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noderivs": "noderivatives",
    "offered": "licensed",
    "provided": "licensed",
    "published": "licensed",
    "released": "licensed",
}

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal {} the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so"
)
_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    f"following conditions are met: 1. {_SOURCE} 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_AUTHOR_NOT_NAMED = (
    "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission."
)
_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by"
_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Passages of licence texts, and the notices that licences ask authors to write.
PASSAGES = [
    ("MIT", f"{_PERMISSION.format('in')}, subject to the following conditions:"),
    ("MIT-0", f"{_PERMISSION.format('in')}. The software is provided \"as is\", without warranty of any kind, express or implied"),
    ("NCSA", f"{_PERMISSION.format('with')}, subject to the following conditions: {_SOURCE}"),
    ("BSD-2-Clause", _REDISTRIBUTION),
    ("BSD-3-Clause", f"{_REDISTRIBUTION} 3. {_NO_ENDORSEMENT}"),
    ("BSD-3-Clause", f"{_REDISTRIBUTION} 3. {_AUTHOR_NOT_NAMED}"),
    ("BSD-4-Clause", f"{_REDISTRIBUTION} 3. {_ADVERTISING} the organization. 4. {_NO_ENDORSEMENT}"),
    ("Apache-1.1", f"{_REDISTRIBUTION} 3. The end-user documentation included with the redistribution, if any, must include the following acknowledgment: \"This product includes software developed by the Apache Software Foundation\""),
    ("ISC", f"{_USE}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_USE}. The software is provided \"as is\" and the author disclaims all warranties with regard to this software"),
    ("HPND", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee is hereby granted, provided that the above copyright notice appear in all copies and that both that copyright notice and this permission notice appear in supporting documentation"),
    ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted, provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("WTFPL", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC-PDM-1.0", "creativecommons.org/publicdomain/mark/1.0"),
    ("CC-PDM-1.0", "This work has been identified as being free of known restrictions under copyright law, including all related and neighboring rights."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-1.0", "The contents of this file are subject to the Mozilla Public License Version 1.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License (the \"License\"). You may not use this file except in compliance with the License."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
]

#: Names by which short notices call a licence, without its version.
_UNVERSIONED = {
    "MIT": ["MIT License", "MIT", "Expat License", "MIT/X11 License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0"],
    "BSD": ["BSD License", "BSD-style License", "BSD"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License", "two-clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License", "three-clause BSD"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "Original BSD License", "four-clause BSD"],
    "0BSD": ["BSD Zero Clause", "Zero-Clause BSD", "0BSD"],
    "ISC": ["ISC License", "ISC"],
    "Zlib": ["zlib License", "zlib/libpng License", "zlib"],
    "NCSA": ["University of Illinois/NCSA Open Source License", "NCSA License"],
    "PostgreSQL": ["PostgreSQL License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "MS-PL": ["Microsoft Public License", "Ms-PL"],
    "MS-RL": ["Microsoft Reciprocal License", "Ms-RL"],
}
#: Names that a version follows, and the versions.
_VERSIONED = {
    "Apache": (["Apache License", "Apache Software License", "Apache"], ["1.0", "1.1", "2.0"]),
    "GPL": (["GNU General Public License", "GNU General Public License (GPL)", "GNU GPL", "GPL"], ["1", "2", "3"]),
    "LGPL": (
        ["GNU Lesser General Public License", "GNU Library General Public License", "GNU Lesser General Public License (LGPL)", "GNU LGPL", "LGPL"],
        ["2", "2.1", "3"],
    ),
    "AGPL": (["GNU Affero General Public License", "GNU Affero General Public License (AGPL)", "GNU AGPL", "AGPL"], ["3"]),
    "GFDL": (["GNU Free Documentation License", "GNU FDL", "GFDL"], ["1.1", "1.2", "1.3"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "EUPL": (["European Union Public Licence", "EUPL"], ["1.0", "1.1", "1.2"]),
    "CDDL": (["Common Development and Distribution License", "CDDL"], ["1.0", "1.1"]),
    "BSL": (["Boost Software License"], ["1.0"]),
    "Artistic": (["Artistic License"], ["1.0", "2.0"]),
    "OFL": (["SIL Open Font License", "Open Font License"], ["1.0", "1.1"]),
    "ODbL": (["Open Database License", "Open Data Commons Open Database License", "ODbL"], ["1.0"]),
    "ODC-By": (["Open Data Commons Attribution License", "ODC-By"], ["1.0"]),
    "PDDL": (["Open Data Commons Public Domain Dedication and License", "PDDL"], ["1.0"]),
}
_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_SPACED = {"ShareAlike": "Share Alike", "NonCommercial": "Non-Commercial", "NoDerivatives": "No Derivatives"}


def _short(licence: str, name: str) -> list[tuple[str, str]]:
    return [(licence, f"Licensed under {lead}{name}") for lead in ("", "the ", "a ", "the terms of the ")]


def _versioned() -> list[tuple[str, str]]:
    found = []
    for family, (names, versions) in _VERSIONED.items():
        for name in names:
            found += _short(family, name)
            for v in versions:
                licence = f"{family}-{v}" if "." in v else f"{family}-{v}.0"
                for form in (f"{name} version {v}", f"{name} v{v}", f"{name} v. {v}", f"{name} {v}", f"{name}v{v}"):
                    found += _short(licence, form)
                found += [(licence, f"Licensed under {lead}version {v} of the {name}") for lead in ("", "the terms of ")]
    return found


def _gnu() -> list[tuple[str, str]]:
    """The notices that the GNU licences end with, and those for one version only."""
    found = []
    for family in ("GPL", "LGPL", "AGPL"):
        names, versions = _VERSIONED[family]
        for name in (n for n in names if n.endswith("License")):
            for v in versions:
                licence = f"{family}-{v}" if "." in v else f"{family}-{v}.0"
                start = f"is free software: you can redistribute it and/or modify it under the terms of the {name}"
                found += [
                    (licence, f"{start} as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version."),
                    (licence, f"{start} as published by the Free Software Foundation, version {v}"),
                    (licence, f"{start} version {v} as published by the Free Software Foundation"),
                ]
    return found


def _commons() -> list[tuple[str, str]]:
    found = []
    for code, name in _COMMONS.items():
        spaced = name
        for word, words in _SPACED.items():
            spaced = spaced.replace(word, words)
        for form in dict.fromkeys((name, spaced)):
            found += _short(f"CC-{code}", f"Creative Commons {form} License")
        found += _short(f"CC-{code}", f"CC {code}")
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            licence = f"CC-{code}-{v}"
            found.append((licence, f"creativecommons.org/licenses/{code}/{v}"))
            found += _short(licence, f"CC {code} {v}")
            for form in dict.fromkeys((name, spaced)):
                found.append((licence, f"Creative Commons {form} {v}"))
                found += _short(licence, f"Creative Commons {form} {v}")
    return found


def _tagged(licences: list[str]) -> list[tuple[str, str]]:
    """Identifiers in source files, and addresses of licence texts."""
    found = []
    for licence in licences:
        found.append((licence, f"SPDX-License-Identifier: {licence}"))
        if not licence.startswith("CC"):
            found += [(licence, f"{site}/{licence}") for site in ("opensource.org/licenses", "opensource.org/license", "spdx.org/licenses")]
        if "GPL" in licence or licence.startswith("GFDL"):
            found.append((licence, f"gnu.org/licenses/{licence.replace('GFDL', 'FDL')}"))
    return [*found, ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"), ("MPL-2.0", "mozilla.org/MPL/2.0")]


def _all() -> list[tuple[str, str]]:
    named = [pair for licence, names in _UNVERSIONED.items() for name in names for pair in _short(licence, name)]
    found = PASSAGES + named + _versioned() + _gnu() + _commons()
    exact = sorted({licence for licence, _ in found} - {"BSD", *_VERSIONED, *(f"CC-{code}" for code in _COMMONS)})
    return list(dict.fromkeys(found + _tagged(exact)))


TEMPLATES = _all()
