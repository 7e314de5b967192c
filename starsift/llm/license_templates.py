"""Standard notices and key passages of common licenses, keyed by SPDX identifier."""


def _build_notices(*names: str) -> tuple[str, ...]:
    return tuple(
        f"{verb} under {name}" for name in names for verb in ("licensed", "released")
    )


def _build_gnu_notices(name: str, version: str) -> tuple[str, ...]:
    return (
        *_build_notices(f"the {name}, version {version}"),
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, "
        "or (at your option) any later version.",
    )


def _build_creative_commons_notices(code: str, terms: str) -> tuple[str, ...]:
    return _build_notices(
        f"CC {code} 4.0", f"a Creative Commons {terms} 4.0 International License"
    )


_BSD_2_CLAUSE_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

LICENSE_TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        *_build_notices("the MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "Apache-2.0": (
        *_build_notices("the Apache License, Version 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (*_build_notices("the BSD 2-Clause License"), _BSD_2_CLAUSE_TEXT),
    "BSD-3-Clause": (
        *_build_notices("the BSD 3-Clause License"),
        f"{_BSD_2_CLAUSE_TEXT} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    "ISC": (
        *_build_notices("the ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        *_build_notices("the Mozilla Public License, version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "GPL-2.0": _build_gnu_notices("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_notices("GNU General Public License", "3"),
    "LGPL-2.1": _build_gnu_notices("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_notices("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _build_gnu_notices("GNU Affero General Public License", "3"),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": _build_notices("CC0 1.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
}

# Phrases that identify a license and its version, or distinguish it from similar licenses. Even a
# partial match must contain every phrase listed here that occurs in the matched template.
LICENSE_NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT",),
    "Apache-2.0": ("Apache", "2.0"),
    "BSD-2-Clause": ("BSD 2",),
    "BSD-3-Clause": ("BSD 3", "endorse"),
    "ISC": ("ISC",),
    "MPL-2.0": ("Mozilla", "2.0"),
    "GPL-2.0": ("GNU General", "2"),
    "GPL-3.0": ("GNU General", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
    "CC-BY-4.0": ("CC BY 4.0", "Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Attribution-NoDerivatives 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "Unlicense": ("unencumbered",),
    "LicenseRef-All-Rights-Reserved": (
        "rights reserved",
        "Rechte vorbehalten",
        "droits réservés",
        "derechos reservados",
    ),
}
