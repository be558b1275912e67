"""How licences announce themselves: full texts, standard headers and common short wordings."""

from __future__ import annotations

from importlib import resources

#: Short notices by licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} "
    "as published by the Free Software Foundation; either version {2} of the License, or (at your option) "
    "any later version."
)
_GNU_ONLY = (
    "you can redistribute it and/or modify it under the terms of the GNU {1} version {2} "
    "as published by the Free Software Foundation."
)
_GNU_KINDS = {
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3"),
}
_LEGAL_CODE = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
    "conditions of this Creative Commons {0} 4.0 International Public License"
)

#: The headers that licences ask for in files, and the openings of legal codes.
HEADERS = [
    *((name, text.format(*kind)) for name, kind in _GNU_KINDS.items() for text in (_GNU, _GNU_ONLY)),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
     "except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
     "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", _LEGAL_CODE.format("Attribution")),
    ("CC-BY-SA-4.0", _LEGAL_CODE.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _LEGAL_CODE.format("Attribution-NonCommercial")),
]

_LEADS = [
    "under", "under the", "under a", "under an", "terms of the", "subject to the", "governed by the", "governed by a",
    "licensed under", "released under", "distributed under", "available under", "published under", "provided under",
]
_GNU_FORMS = ["GNU {0} version {1}", "GNU {0} v{1}", "GNU {0} {1}", "GNU {0} ({2}) version {1}", "GNU {0} ({2}) v{1}",
              "GNU {2} version {1}", "GNU {2} v{1}", "GNU {2}v{1}", "{2} version {1}", "{2} v{1}", "{2}v{1} license", "{2} {1}"]
_CC_FORMS = ["Creative Commons {0} 4.0", "Creative Commons {0} License 4.0", "Creative Commons {1} 4.0", "CC {1} 4.0"]
_CC_KINDS = {
    "CC-BY-4.0": ("Attribution", "BY"),
    "CC-BY-SA-4.0": ("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-NC-4.0": ("Attribution-NonCommercial", "BY-NC"),
}
#: What the licences are called after one of the leads.
_NAMES = {
    "Apache-2.0": ["Apache License Version 2.0", "Apache License 2.0", "Apache License v2", "Apache License v 2.0",
                   "Apache License v2.0", "Apache 2.0", "Apache 2 license", "Apache v2 license", "Apache v2.0",
                   "Apache Software License 2.0", "Apache Software License Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD license", "FreeBSD license"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD license", "Modified BSD license",
                     "Revised BSD license", "BSD-style license"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "Creative Commons CC0", "CC0 license"],
    "ISC": ["ISC license"],
    "MIT": ["MIT license", "MIT open source license", "MIT/X11 license", "MIT (X11) license", "Expat license"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License v2.0",
                "Mozilla Public License v. 2.0", "MPL 2.0", "MPL v2.0", "MPL version 2.0"],
    **{name: [form.format(*kind) for form in _CC_FORMS] for name, kind in _CC_KINDS.items()},
    **{name: [form.format(kind[1], kind[2], name.split("-")[0]) for form in _GNU_FORMS]
       for name, kind in _GNU_KINDS.items()},
}
#: Titles and addresses that need no lead.
_ALONE = [
    ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    ("CC-BY-4.0", "creativecommons.org/licenses/by/4.0"),
    ("CC-BY-SA-4.0", "creativecommons.org/licenses/by-sa/4.0"),
    ("CC-BY-NC-4.0", "creativecommons.org/licenses/by-nc/4.0"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "opensource.org/licenses/MIT"),
    *((name, f"terms of version {kind[2]} of the GNU {kind[1]}") for name, kind in _GNU_KINDS.items()),
]


def short_wordings() -> list[tuple[str, str]]:
    """(license, wording): names after usual leads, also as "licence", addresses and SPDX tags."""
    led = [(name, f"{lead} {called}") for name, all_names in _NAMES.items() for called in all_names for lead in _LEADS]
    british = [(name, text.replace("icense", "icence")) for name, text in led if "icense" in text]
    return led + british + _ALONE + [(name, f"SPDX-License-Identifier: {name}") for name in _NAMES]


def full_texts() -> dict[str, str]:
    """The whole text of each licence that has one here."""
    folder = resources.files("encore.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def long_notices() -> list[tuple[str, str]]:
    """(license, text): full texts, headers and whole sentences."""
    return sorted(full_texts().items()) + HEADERS + list(NOTICES.items())
