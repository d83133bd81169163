"""Templates for the licence notices commonly found in files."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a licence notice and the key phrases that a match must contain.

    If ``key_phrases`` is empty, the full text is required.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short declarations and the standard opening sentences of common licences.
TEMPLATES = (
    LicenseTemplate(
        "agpl-3",
        "GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("Affero General Public License", "version 3"),
    ),
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("apache-2", "apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate("proprietary", "All rights reserved"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
