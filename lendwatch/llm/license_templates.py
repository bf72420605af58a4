"""Built-in templates for common licenses. Pass a larger template table to ``scan_licenses`` to detect others."""

from pyspark.sql import DataFrame, SparkSession

from lendwatch.sources.scratch import create_local_dataframe

RESERVED = "reserved"

# Maps each SPDX identifier to its category, followed by the license's common names.
_LICENSES = {
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
    ),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("permissive", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    "EPL-2.0": ("copyleft", "Eclipse Public License, version 2.0"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("permissive", "ISC License"),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "GNU LGPL v2.1",
    ),
    "LGPL-3.0": (
        "copyleft",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
    ),
    "MIT": ("permissive", "MIT License"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    "Unlicense": ("permissive", "Unlicense"),
}
_NOTICE_FORMATS = (
    "This work is licensed under the {}",
    "This file is released under the terms of the {}",
)

# Standard notice and grant texts, using the wording recommended by each license's publisher.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
    option) any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as ``license``, ``category`` and ``text``, with several variants per license."""
    rows = [("All-Rights-Reserved", RESERVED, "All rights reserved.")]
    for spdx_id, (category, *names) in _LICENSES.items():
        texts = [
            notice_format.format(name)
            for name in names
            for notice_format in _NOTICE_FORMATS
        ]
        texts += [f"SPDX-License-Identifier: {spdx_id}", _LICENSE_TEXTS.get(spdx_id)]
        rows += [(spdx_id, category, text) for text in texts if text]
    return create_local_dataframe(
        spark, rows, "license string, category string, text string"
    )
