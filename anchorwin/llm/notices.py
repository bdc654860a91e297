"""Wording of common licence notices, as their authors ask to state them.

Words in double brackets tell a licence from its relatives. A text must have
them as they stand, one after another; of the rest some may be missing.
A licence with several wordings has them as a tuple.
"""


def _gnu(licence: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the [[GNU {licence}]] as published
        by the Free Software Foundation, either [[version {version}]] of the License, or (at your option) any later version."""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution."""
_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used [[to endorse or promote products]]
    derived from this software without specific prior written permission."""

LICENCE_NOTICES = {
    "MIT (reference)": "Released under the [[MIT]] License.",
    "Apache-2.0 (reference)": "Licensed under the [[Apache]] License, Version [[2.0]].",
    "GPL-3.0 (reference)": "This work is licensed under the [[GNU General Public License, version 3]].",
    "CC-BY-NC-4.0 (reference)": "Licensed under [[CC BY-NC 4.0]].",
    "MIT": _MIT + """, subject to the following conditions: The above copyright notice and this permission notice shall be included in
        all copies or substantial portions of the Software.""",
    "MIT-0": _MIT + ". [[The Software is provided]] \"as is\", without warranty of any kind",
    "Apache-2.0": """Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": (f"{_BSD} 3. {_NO_ENDORSEMENT}",
                     f"{_BSD} 3. The name of the author may not be used [[to endorse or promote products]] derived from this software without "
                     "specific prior written permission."),
    "BSD-4-Clause": f"""{_BSD} 3. All [[advertising materials mentioning features]] or use of this software must display the following
        acknowledgement: This product includes software developed by the copyright holder. 4. {_NO_ENDORSEMENT}""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        [[provided that the above copyright notice]] and this permission notice appear in all copies.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is [[hereby granted.
        THE SOFTWARE]] IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
        and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented;
        you must not claim that you wrote the original software.""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
        transmit the Software, and to prepare derivative works of the Software""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial
        or non-commercial, and by any means.""",
    "MPL-1.1": """The contents of this file are subject to the [[Mozilla Public License Version 1.1]] (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the [[Eclipse Public License 2.0]]
        which is available at https://www.eclipse.org/legal/epl-2.0/""",
}
