"""Templates for common license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. ``license`` is the SPDX identifier, where one exists."""

    license: str
    text: str


# Short notices, plus the opening words of standard public license headers and grants.
TEMPLATES = (
    LicenseTemplate("AGPL-3.0", "GNU Affero General Public License, version 3"),
    LicenseTemplate(
        "AGPL-3.0", "under the terms of the GNU Affero General Public License"
    ),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("CC-BY-4.0", "Licensed under CC BY 4.0"),
    LicenseTemplate("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    LicenseTemplate("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    LicenseTemplate(
        "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    LicenseTemplate("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    LicenseTemplate(
        "CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"
    ),
    LicenseTemplate("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    LicenseTemplate("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 2",
    ),
    LicenseTemplate(
        "GPL-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    LicenseTemplate(
        "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3",
    ),
    LicenseTemplate(
        "GPL-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("LGPL", "under the terms of the GNU Lesser General Public License"),
    LicenseTemplate("MIT", "Licensed under the MIT License"),
    LicenseTemplate("MIT", "Released under the MIT License"),
    LicenseTemplate("MIT", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("Proprietary", "All rights reserved"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
