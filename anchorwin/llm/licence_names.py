"""Licences that a text names in a few words, such as "released under the MIT License"."""

from __future__ import annotations

import re

LICENCE = r"(?: (?:public )?licen[cs]e)"
VERSION = r"(?: ?(?:version |v )?v?(?P<version>\d+(?:\.\d+)*))?"
OF = r"(?:version (?P<of>\d+(?:\.\d+)*) of the )?"

#: What each licence is called, in lower case and without punctuation. The first that fits counts.
NAMES = {
    "CC0": rf"(?:cc0|creative commons (?:zero|cc0))(?: universal)?{VERSION}(?: universal)?",
    "CC-BY": rf"(?:cc|creative commons) (?:by|attribution)(?P<terms>(?: (?:non ?commercial|nc|share ?alike|sa|no ?deriv\w*(?: works)?|nd))*)"
             rf"{LICENCE}?(?: cc by(?: (?:nc|sa|nd))*)?{VERSION}(?: (?:international|unported|generic))?{LICENCE}?",
    "AGPL": rf"{OF}(?:gnu )?(?:affero general public licen[cs]e(?: agpl)?|agpl){VERSION}",
    "LGPL": rf"{OF}(?:gnu )?(?:(?:lesser|library) general public licen[cs]e(?: lgpl)?|lgpl){VERSION}",
    "GPL": rf"{OF}(?:gnu )?(?:general public licen[cs]e(?: gpl)?|gpl){VERSION}",
    "MPL": rf"{OF}(?:mozilla public licen[cs]e(?: mpl)?|mpl){VERSION}",
    "EPL": rf"{OF}(?:eclipse public licen[cs]e(?: epl)?|epl){VERSION}",
    "EUPL": rf"{OF}(?:european union public licen[cs]e(?: eupl)?|eupl){VERSION}",
    "Apache": rf"{OF}apache(?: software)?{LICENCE}?{VERSION}{LICENCE}?",
    "BSL": rf"boost software licen[cs]e{VERSION}",
    "OFL": rf"(?:sil )?open font licen[cs]e{VERSION}",
    "Artistic": rf"artistic licen[cs]e{VERSION}",
    "BSD-4-Clause": rf"(?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd){LICENCE}?",
    "BSD-3-Clause": rf"(?:(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd){LICENCE}?",
    "BSD-2-Clause": rf"(?:(?:2|two) clause bsd|bsd (?:2|two) clause|(?:simplified|freebsd) bsd|freebsd){LICENCE}?",
    "0BSD": rf"(?:0bsd|(?:0|zero) clause bsd|bsd (?:0|zero) clause){LICENCE}?",
    "BSD": rf"bsd{LICENCE}?",
    "MIT-0": rf"mit (?:0|no attribution){LICENCE}?",
    "MIT": rf"(?:mit(?: x11| expat)?|x11|expat){LICENCE}?",
    "ISC": rf"isc{LICENCE}?",
    "Zlib": rf"zlib(?: libpng)?{LICENCE}?",
    "Unlicense": r"unlicense",
    "WTFPL": r"wtfpl",
}
PATTERNS = {name: re.compile(rf"(?:{pattern})(?!\S)") for name, pattern in NAMES.items()}
ANY = "|".join(re.sub(r"\?P<\w+>", "?:", pattern) for pattern in NAMES.values())
#: "under" and up to five words before the name; the full name of a Creative Commons licence needs no such start.
START = re.compile(rf"(?<!\S)(?:(?:under|subject to|license identifier) (?:\S+ ){{0,5}}?(?=(?:{ANY})(?!\S))|(?=(?:cc by|creative commons attribution) ))")
ALSO = re.compile(r" (?:and|or)(?: the| a)? ")
BEFORE = re.compile(r"(?<!\S)(?:(?:(?:this|the) \S+ is )?(?:dual )?(?:licen[cs]ed|released|distributed|published|available|provided|shared) |spdx )$")
#: Names that are also those of an institute or a product, so a word such as "licensed" must come before them.
AMBIGUOUS = {"mit", "isc", "bsd", "apache", "zlib", "x11", "expat", "freebsd"}


def _label(name: str, match: re.Match) -> str:
    found = match.groupdict()
    terms = found.get("terms") or ""
    for code, pattern in (("NC", "nc|non"), ("ND", "nd|no ?deriv"), ("SA", "sa|share")):
        if re.search(rf"\b(?:{pattern})", terms):
            name += f"-{code}"
    version = found.get("of") or found.get("version")
    return name if version is None else f"{name}-{version}" if "." in version else f"{name}-{version}.0"


def named_licences(words: str) -> list[tuple[str, int, int]]:
    """(licence, first word, end word) of each licence that ``words`` name.

    ``words`` are in lower case with one blank between them. A licence named
    without its version is reported without one.
    """
    found, end = [], 0
    for start in START.finditer(words):
        if start.start() < end:
            continue
        before = BEFORE.search(words, max(0, start.start() - 80), start.start())
        first, at = before.start() if before else start.start(), start.end()
        while True:
            name, match = next(((n, m) for n, p in PATTERNS.items() if (m := p.match(words, at))), (None, None))
            if match is None or (not before and match[0] in AMBIGUOUS) or (not start[0] and not match["version"]):
                break
            at_word = words.count(" ", 0, first)
            end = match.end()
            found.append((_label(name, match), at_word, at_word + words.count(" ", first, end) + 1))
            also = ALSO.match(words, end)
            if also is None:
                break
            first = at = also.end()
    return found
