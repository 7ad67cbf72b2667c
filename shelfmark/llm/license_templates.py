"""Text templates for common licence notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a notice's text, with the licence's SPDX-style identifier and category."""

    license: str
    category: str
    text: str


# Every template contains at least one of these keywords. Only the text around them is scanned.
TRIGGER_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "domain",
)

# Adding, removing or changing one of these words, or a version, indicates a different licence.
DISTINGUISHING_WORDS = frozenset(
    "no not nor never neither only lesser affero nc nd sa noncommercial noderivatives sharealike"
    " mit bsd isc apache mozilla gnu gpl lgpl agpl mpl cc0".split()
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}

_NOTICES = (
    Template("MIT", "permissive", _MIT_GRANT),
    Template("MIT", "permissive", "under the MIT License"),
    Template("ISC", "permissive", _ISC_GRANT),
    Template("ISC", "permissive", "under the ISC License"),
    Template("BSD-2-Clause", "permissive", _BSD_GRANT),
    Template("BSD-3-Clause", "permissive", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
    Template("Apache-2.0", "permissive", _APACHE_HEADER),
    Template("Apache-2.0", "permissive", "under the Apache License, Version 2.0"),
    Template("MPL-2.0", "copyleft", _MOZILLA_HEADER),
    *(
        Template(name, "copyleft", text.format(name=title, version=version))
        for name, (title, version) in _GNU_LICENSES.items()
        for text in (_GNU_HEADER, "under the {name}, version {version}")
    ),
    *(
        Template(f"CC-{code}-4.0", category, text)
        for code, (title, category) in _CREATIVE_COMMONS.items()
        for text in (
            f"licensed under CC {code} 4.0",
            f"licensed under a Creative Commons {title} 4.0 International License",
        )
    ),
    Template("CC0-1.0", "public_domain", "CC0 1.0 Universal Public Domain Dedication"),
    Template("Unlicense", "public_domain", _UNLICENSE),
)

# One-line SPDX tags that declare a source file's licence.
_SPDX_TAGS = dict.fromkeys(
    notice._replace(text=f"SPDX-License-Identifier: {notice.license}")
    for notice in _NOTICES
)

TEMPLATES = (
    *_NOTICES,
    *_SPDX_TAGS,
    Template("All-Rights-Reserved", "restricted", "All rights reserved."),
)
