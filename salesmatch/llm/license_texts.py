"""License wording as templates.

``{words}`` may be left out, and ``<name:n>`` stands for any text of up to ``n`` words.  Every other word
is mandatory.  Case and punctuation don't count.
"""

from __future__ import annotations

from itertools import product

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {(including the next paragraph)} shall be included in all copies
or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <holders:12> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{1} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{2} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
{3} Neither the name of <holder:12> nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <holders:12> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<holders:12> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""

#: What a Creative Commons license may add to attribution, as written in its name.
_RESTRICTIONS = {
    "nc": ["NonCommercial", "Non Commercial"],
    "sa": ["ShareAlike", "Share Alike"],
    "nd": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs"],
}


def _creative_commons() -> dict[str, str]:
    """Every Creative Commons license by its name and by its code; a restriction that it has is mandatory."""
    version = "{1} {2} {3} {4} {0} {5} {International} {Unported} {Generic}"
    found = {}
    for parts in [(), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")]:
        label = "-".join(["cc-by", *parts])
        found[f"licensed under {{the}} {{a}} {{Creative Commons}} {label.replace('-', ' ')} {version}"] = label
        for names in product(*(_RESTRICTIONS[p] for p in parts)):
            found[" ".join(["Creative Commons Attribution", *names, version, "{Public} License"])] = label
    return found


#: License wording with markup, and the license that it grants.
TEMPLATES = {
    MIT: "mit",
    _BSD_CONDITIONS + _BSD_DISCLAIMER: "bsd-2",
    _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER: "bsd-3",
    "{this work is} licensed under the Apache License, version 2 {0}": "apache-2",
    "licensed under the GNU General Public License {as published by the Free Software Foundation} version <version:1>": "gpl",
    "under the terms of the GNU General Public License": "gpl",
    "under the terms of the GNU Lesser General Public License": "lgpl",
    "under the terms of the GNU Affero General Public License": "agpl",
    "subject to the terms of the Mozilla Public License {v} {version} 2": "mpl-2",
    "all rights reserved": "all-rights-reserved",
} | _creative_commons()
