"""Default license notice templates, in their standard public wording."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a license notice, labelled with its SPDX id.

    ``required`` lists the words that distinguish it from similar licenses. All must be aligned, regardless of coverage.
    """

    license: str
    text: str
    required: str = ""


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
# GNU licenses as (SPDX id, name qualifier, version).
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
# Creative Commons licenses: short name -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate("MIT", "Released under the MIT License.", "MIT License"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2.0"
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_CLAUSES),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    *(
        LicenseTemplate(spdx_id, wording, f"GNU {qualifier} {version}")
        for spdx_id, qualifier, version in _GNU_LICENSES
        for wording in (
            f"licensed under the GNU {qualifier} General Public License, version {version}",
            f"you can redistribute it and/or modify it under the terms of the GNU {qualifier} General Public License as "
            f"published by the Free Software Foundation, either version {version} of the License",
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-{version}",
            f"Licensed under {prefix} {terms} {version}",
            f"{terms} {version}",
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for prefix, terms in (("CC", short_name), ("a Creative Commons", full_name))
    ),
)
