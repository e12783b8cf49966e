"""Licence notices and full licence texts to look for, by SPDX identifier.

Versions and variants of a licence differ in a word or two, so each has its
own template: the scan takes the one that explains most words of a place.
Identifiers without a version stand for notices that name none.
"""

from importlib.resources import files
from itertools import product

MIT_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

GNU_GRANT = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
GNU_NOTICES = [
    GNU_GRANT + """ as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version.""",
    GNU_GRANT + " as published by the Free Software Foundation, version {} of the License.",
    GNU_GRANT + " version {} as published by the Free Software Foundation.",
    "This work is licensed under the GNU {}, version {}.",
]
GNU_LICENSES = [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("LGPL", "Lesser General Public License", ["2", "2.1", "3"]),
    ("AGPL", "Affero General Public License", ["3"]),
]

GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {} or any later version published by the Free Software Foundation"""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""

BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

ISC_PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

MPL_1_NOTICE = """The contents of this file are subject to the Mozilla Public License Version {} (the "License"); you may
not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/"""

CC_VERSIONS = [("1.0", "Generic"), ("2.0", "Generic"), ("2.1", ""), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]
CC_WORDS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "SA": ["ShareAlike", "Share-Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No-Derivatives", "No-Derivs", "No Derivative Works"],
}
CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

AGPL_SECTION_13 = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users interacting
with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the
Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software. This Corresponding Source shall include
the Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated
pursuant to the following paragraph. Notwithstanding any other provision of this License, you have permission to link or
combine any covered work with a work licensed under version 3 of the GNU General Public License into a single combined
work, and to convey the resulting work. The terms of this License will continue to apply to the part which is the
covered work, but the work with which it is combined will remain governed by version 3 of the GNU General Public
License. """


def gnu_notices() -> list[tuple[str, str]]:
    """Notices of the GNU licences, with and without a version."""
    found = []
    for short, name, versions in GNU_LICENSES:
        found += [(f"{short}-{v if '.' in v else v + '.0'}", notice.format(name, v)) for v in versions for notice in GNU_NOTICES]
        found.append((short, GNU_GRANT.format(name) + " as published by the Free Software Foundation."))
    return found


def creative_commons_notices() -> list[tuple[str, str]]:
    """Long and short notices of every Creative Commons licence, in the usual spellings."""
    found = []
    for (version, kind), variant in product(CC_VERSIONS, CC_VARIANTS):
        name = f"CC-{variant}-{version}"
        found.append((name, f"Licensed under CC {variant} {version}."))
        for words in product(*(CC_WORDS[part] for part in variant.split("-"))):
            licence = f"icensed under a Creative Commons {'-'.join(words)} {version} {kind} License."
            found += [(name, "L" + licence), (name, "This work is l" + licence)]
    return found


def full_texts() -> list[tuple[str, str]]:
    """Whole licences.  GPL-3.0 and AGPL-3.0 share most of their terms, so both stand here without preamble."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("lexigroup.llm") / "full_licenses").iterdir()}
    terms = texts["GPL-3.0"].split("TERMS AND CONDITIONS")[1]
    before, rest = terms.split("13. Use with the GNU Affero General Public License.")
    after = rest[rest.index("14. Revised Versions"):]
    before, after = (part.replace("GNU General Public", "GNU Affero General Public") for part in (before, after))
    return sorted((texts | {"GPL-3.0": terms, "AGPL-3.0": before + AGPL_SECTION_13 + after}).items())


#: (identifier, text)
LICENSE_TEMPLATES = [
    ("MIT", MIT_PERMISSION),
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *gnu_notices(),
    *((f"GFDL-{v}", GFDL_NOTICE.format(v)) for v in ("1.1", "1.2", "1.3")),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_NAMES}"),
    ("BSD-4-Clause", f"{BSD_CONDITIONS} {BSD_ADVERTISING} {BSD_NAMES}"),
    ("ISC", ISC_PERMISSION),
    ("MPL-2.0", MPL_NOTICE),
    *((f"MPL-{v}", MPL_1_NOTICE.format(v)) for v in ("1.0", "1.1")),
    *creative_commons_notices(),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    *full_texts(),
]
