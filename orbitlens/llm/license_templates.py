"""Licence texts and the notices by which works state their licence, by SPDX identifier.

The folder ``license_texts`` holds the full texts, named by identifier.  The text of
a GNU licence alone doesn't allow later versions, so it counts as that version only.
"""

from __future__ import annotations

from importlib import resources

_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
                "use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
                "http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
                "http://www.boost.org/LICENSE_1_0.txt)"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
                "to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    ("GFDL-1.3-or-later", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                          "Documentation License, Version 1.3 or any later version published by the Free Software Foundation"),
    ("GFDL-1.2-or-later", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                          "Documentation License, Version 1.2 or any later version published by the Free Software Foundation"),
]

_GNU = [("GPL", "1.0", "General"), ("GPL", "2.0", "General"), ("GPL", "3.0", "General"), ("LGPL", "2.0", "Library General"),
        ("LGPL", "2.1", "Lesser General"), ("LGPL", "3.0", "Lesser General"), ("AGPL", "3.0", "Affero General")]

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_notices(family: str, version: str, kind: str) -> list[tuple[str, str]]:
    only, later, number = f"{family}-{version}-only", f"{family}-{version}-or-later", version.removesuffix(".0")
    named = f"the GNU {kind} Public License"
    work = "library" if family == "LGPL" else "program"
    free = f"This {work} is free software: you can redistribute it and/or modify it under the terms of {named}"
    return [
        (only, f"This work is licensed under {named}, version {number}."),
        (later, f"This work is licensed under {named}, version {number} or later."),
        (later, f"{free} as published by the Free Software Foundation, either version {number} of the License, or (at your "
                "option) any later version."),
        (only, f"{free} as published by the Free Software Foundation, version {number} of the License."),
        (only, f"{free} version {number} as published by the Free Software Foundation."),
    ]


def _creative_commons_notices(terms: str, name: str) -> list[tuple[str, str]]:
    return [(f"CC-{terms}-{version}", notice) for version, scope in (("4.0", "International"), ("3.0", "Unported")) for notice in (
        f"This work is licensed under a Creative Commons {name} {version} {scope} License.", f"Licensed under CC {terms} {version}.")]


def license_templates() -> list[tuple[str, str]]:
    """Identifier and wording of every full text, notice and identifier tag."""
    # Package resources are found in a zip file too.
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    texts = sorted((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in files if file.name.endswith(".txt"))
    if not texts:
        raise FileNotFoundError("the package lacks its licence texts")
    notices = [*_NOTICES, *(n for own in _GNU for n in _gnu_notices(*own)),
               *(n for own in _CREATIVE_COMMONS.items() for n in _creative_commons_notices(*own))]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in texts + notices})]
    return texts + notices + tags
