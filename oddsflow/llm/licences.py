"""Licence detection with ordered signature rules.

A text is read as lower-case words.  Keywords found among its words decide which
rules run at all.  Matches of the rules then compete: a match that lies within
one of higher priority is suppressed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from oddsflow.llm import wordhash as wh
from oddsflow.llm.common import read

# Phrases that are always reported, wherever their words stand together.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licence label, a word that its text must hold, and its name as a pattern over
# lower-case words joined by single spaces.
LICENCES = (
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: (?:v ?|version )?3(?: 0)?)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e (?:v ?|version )?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e (?:v ?|version )?3"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public licen[sc]e"),
    ("gpl-2.0", "general", r"(?:gnu )?general public licen[sc]e (?:v ?|version )?2"),
    ("gpl-3.0", "general", r"(?:gnu )?general public licen[sc]e (?:v ?|version )?3"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e(?: (?:v ?|version )?1 [123])?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e (?:v ?|version )?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e (?:v ?|version )?2(?: 0)?"),
    ("mit", "mit", r"mit(?: expat| x11)? licen[sc]e"),
    ("mit-0", "mit", r"mit no attribution(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[sc]e)?"),
    ("bsd-2-clause", "freebsd", r"freebsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)?"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause|0 clause bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (?:v ?|version )?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e (?:v ?|version )?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e (?:v ?|version )?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e (?:v ?|version )?2(?: 0)?"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[sc]e"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[sc]e"),
    ("cpl-1.0", "common", r"common public licen[sc]e"),
    ("ipl-1.0", "ibm", r"ibm public licen[sc]e"),
    ("eupl-1.1", "eupl", r"eupl (?:v ?|version )?1 1"),
    ("eupl-1.2", "eupl", r"eupl (?:v ?|version )?1 2"),
    ("eupl-1.2", "european", r"european union public licen[sc]e"),
    ("cecill-b", "cecill", r"cecill b(?: free software)? licen[sc]e(?: agreement)?"),
    ("cecill-c", "cecill", r"cecill c(?: free software)? licen[sc]e(?: agreement)?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? licen[sc]e(?: agreement)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e 2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("busl-1.1", "business", r"business source licen[sc]e"),
    ("sspl-1.0", "server", r"server side public licen[sc]e"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("libpng", "libpng", r"libpng licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("php-3.01", "php", r"php licen[sc]e"),
    ("python-2.0", "python", r"python(?: software foundation)? licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beer", r"beer ?ware licen[sc]e"),
    ("lppl-1.3c", "latex", r"latex project public licen[sc]e"),
    ("mulanpsl-2.0", "mulan", r"mulan (?:psl|permissive software licen[sc]e) ?(?:v ?|version )?2"),
    ("qpl-1.0", "q", r"q public licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c software (?:and document )?(?:notice and )?licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("afl-3.0", "academic", r"academic free licen[sc]e"),
    ("osl-3.0", "open", r"open software licen[sc]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[sc]e"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[sc]e"),
    ("odc-by-1.0", "commons", r"open data commons attribution licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("upl-1.0", "universal", r"universal permissive licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-4.0", "creative", r"creative commons attribution 4 0"),
    ("cc-by", "creative", r"creative commons attribution"),
    ("public-domain", "domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary"),
)

# Stands in open and closed licences alike, so it counts only where nothing else is found.
RESERVED = ("proprietary", "rights", "all rights reserved")

# Up to 250 words, as few as possible, between two sentences of one licence text.
GAP = r"(?:[^ ]+ ){0,250}?"
MIT_GRANT = r"permission is hereby granted free of charge"
BSD_GRANT = r"redistribution and use in source and binary forms"
ISC_GRANT = r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
ENDORSE = r"be used to endorse or promote products derived from this software"
ADVERTISE = r"all advertising materials mentioning features or use of this software"


def gnu_notice(name: str, version: str) -> str:
    """The notice that puts a file under a GNU licence, up to its last mention of it."""
    name = rf"(?:gnu )?{name}general public license"
    return (rf"{name} as published by the free software foundation (?:either )?version {version}"
            rf"(?: {GAP}copy of the {name})?")


# Sentences that tell a licence whose text doesn't name it, in the same form.  Licences that
# share their opening are told by a later sentence: such a rule spans both, and comes before
# the rule for the opening alone.
SENTENCES = (
    ("agpl-3.0", "affero", gnu_notice("affero ", "3")),
    ("lgpl-2.1", "lesser", gnu_notice("lesser ", "2 1")),
    ("lgpl-3.0", "lesser", gnu_notice("lesser ", "3")),
    ("lgpl-2.0", "library", gnu_notice("library ", "2")),
    ("gpl-2.0", "general", r"(?<!lesser )(?<!library )(?<!affero )" + gnu_notice("", "2")),
    ("gpl-3.0", "general", r"(?<!lesser )(?<!library )(?<!affero )" + gnu_notice("", "3")),
    ("bsl-1.0", "organization", rf"{MIT_GRANT} to any person or organization obtaining a copy"),
    ("ofl-1.1", "font", rf"{MIT_GRANT} to any person obtaining a copy of the font software"),
    ("mit-0", "furnished", rf"{MIT_GRANT} to any person obtaining a copy {GAP}"
     r"to permit persons to whom the software is furnished to do so the software is provided"),
    ("ncsa", "deal", rf"{MIT_GRANT} to any person obtaining a copy {GAP}to deal with the software(?: {GAP}may {ENDORSE})?"),
    ("json", "evil", rf"{MIT_GRANT} {GAP}the software shall be used for good not evil"),
    ("x11", "consortium", rf"{MIT_GRANT} {GAP}the name of the x consortium shall not be used"),
    ("upl-1.0", "larger", rf"(?:{MIT_GRANT} {GAP})?each a larger work to which the software is contributed by such licensors"),
    ("mit", "hereby", MIT_GRANT),
    ("openssl", "openssl", rf"{BSD_GRANT} {GAP}{ADVERTISE} {GAP}software developed by the openssl project"),
    ("apache-1.1", "apache", rf"{BSD_GRANT} {GAP}software developed by the apache software foundation"),
    ("bsd-4-clause", "advertising", rf"{BSD_GRANT} {GAP}{ADVERTISE}(?: {GAP}may (?:not )?{ENDORSE})?"),
    ("bsd-3-clause", "endorse", rf"{BSD_GRANT} {GAP}may (?:not )?{ENDORSE}"),
    ("bsd-2-clause", "materials", rf"{BSD_GRANT} {GAP}other materials provided with the distribution this software is provided"),
    ("bsd-4-clause", "advertising", ADVERTISE),
    ("bsd-3-clause", "endorse", rf"may {ENDORSE}"),
    ("bsd", "redistribution", BSD_GRANT),
    ("0bsd", "fee", rf"{ISC_GRANT} the software is provided"),
    ("curl", "fee", rf"{ISC_GRANT} {GAP}except as contained in this notice the name of a copyright holder"),
    ("isc", "fee", ISC_GRANT),
    ("postgresql", "agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("apache-2.0", "apache", r"www apache org licenses license 2 0"),
    ("apache-2.0", "contributor", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge "
     r"royalty free irrevocable copyright license"),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software(?: released into the public domain)?"),
    ("cc0-1.0", "waived", r"waived all copyright and related or neighbou?ring rights"),
    ("artistic-1.0", "semblance", r"the copyright holder maintains some semblance of artistic control"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("ruby", "ruby", r"ruby is copyrighted free software"),
    ("wtfpl", "want", r"do what the fuck you want to(?: public license)?"),
    ("proprietary", "unauthorized", r"unauthorized copying of this file"),
)

# SPDX identifiers; those of the GNU licences may have "-only" or "-or-later" added.
SPDX_IDS = """
0BSD AAL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 AML AMPAS ANTLR-PD APAFML APL-1.0 APSL-1.0 APSL-1.1
APSL-1.2 APSL-2.0 Afmparse Aladdin Apache-1.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-1.0-cl8
Artistic-2.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-2-Clause-Views BSD-3-Clause BSD-3-Clause-Attribution
BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-3-Clause-Modification BSD-3-Clause-No-Nuclear-License
BSD-3-Clause-No-Nuclear-Warranty BSD-3-Clause-Open-MPI BSD-4-Clause BSD-4-Clause-UC BSD-Protection BSD-Source-Code BSL-1.0
BUSL-1.1 Beerware BitTorrent-1.0 BitTorrent-1.1 BlueOak-1.0.0 CAL-1.0 CATOSL-1.1 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0
CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5
CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-1.0
CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-PDDC
CC0-1.0 CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1
CECILL-B CECILL-C CERN-OHL-1.1 CERN-OHL-1.2 CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 CNRI-Python CPAL-1.0 CPL-1.0 CPOL-1.02
CUA-OPL-1.0 ClArtistic Condor-1.1 ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 EPL-1.0 EPL-2.0 EUDatagrid EUPL-1.0 EUPL-1.1 EUPL-1.2
Elastic-2.0 Entessa FSFAP FSFUL FSFULLR FTL Fair Frameworx-1.0 GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 Glide HPND
HPND-sell-variant ICU IJG IPA IPL-1.0 ISC ImageMagick Imlib2 Info-ZIP Intel Interbase-1.0 JSON JasPer-2.0 LAL-1.2 LAL-1.3
LGPL-2.0 LGPL-2.1 LGPL-3.0 LGPLLR LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2 LPPL-1.3a LPPL-1.3c LiLiQ-P-1.1 LiLiQ-R-1.1
LiLiQ-Rplus-1.1 Libpng MIT MIT-0 MIT-CMU MIT-Modern-Variant MIT-advertising MIT-enna MIT-feh MITNFA MPL-1.0 MPL-1.1 MPL-2.0
MPL-2.0-no-copyleft-exception MS-PL MS-RL MirOS Motosoto MulanPSL-1.0 MulanPSL-2.0 Multics NASA-1.3 NCSA NGPL NLPL NOSL NPL-1.0
NPL-1.1 NPOSL-3.0 NTP Naumen Net-SNMP NetCDF Nokia OCLC-2.0 ODC-By-1.0 ODbL-1.0 OFL-1.0 OFL-1.1 OGL-UK-1.0 OGL-UK-2.0 OGL-UK-3.0
OGTSL OLDAP-2.8 OSET-PL-2.1 OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0 OpenSSL PDDL-1.0 PHP-3.0 PHP-3.01 PSF-2.0 Parity-6.0.0
Parity-7.0.0 PolyForm-Noncommercial-1.0.0 PolyForm-Small-Business-1.0.0 PostgreSQL Python-2.0 Python-2.0.1 QPL-1.0 RPL-1.1 RPL-1.5
RPSL-1.0 RSCPL Ruby SGI-B-1.0 SGI-B-1.1 SGI-B-2.0 SISSL SISSL-1.2 SMLNJ SPL-1.0 SSPL-1.0 SimPL-2.0 Sleepycat TCL TCP-wrappers
UPL-1.0 Unicode-3.0 Unicode-DFS-2015 Unicode-DFS-2016 Unlicense VSL-1.0 Vim W3C W3C-19980720 W3C-20150513 WTFPL Watcom-1.0 X11
XFree86-1.1 Xnet YPL-1.0 YPL-1.1 ZPL-1.1 ZPL-2.0 ZPL-2.1 Zend-2.0 Zlib bzip2-1.0.6 curl libpng-2.0 libtiff zlib-acknowledgement
"""
SPDX_LABELS = {re.sub("[^a-z0-9]+", " ", name): name for name in SPDX_IDS.lower().split()}
SPDX_ID = rf"({'|'.join(sorted(SPDX_LABELS, key=len, reverse=True))})(?: only| or later)?(?= )"
SPDX_WITH = r"(?: with (?:[a-z0-9]+ ){1,4}?(?:exception|note)(?: [0-9]+)*)?"
# A tag with its whole expression, such as "(MIT OR Apache-2.0) AND ISC".
SPDX = re.compile(rf" spdx licen[sc]e identifier( {SPDX_ID}{SPDX_WITH}(?: (?:and|or) {SPDX_ID}{SPDX_WITH})*)(?= )")
SPDX_NEXT = re.compile(rf"(?:^| and| or) {SPDX_ID}{SPDX_WITH}")

# Ways to name a licence, from the most to the least telling, with their weight.
FORMS = (
    (0.98, r"spdx licen[sc]e identifier {}"),
    (0.95, r"(?:licensed|distributed|released|published|available|covered) under (?:the |an? )?(?:terms (?:and conditions )?of (?:the )?)?{}"),
    (0.9, r"(?:subject to|governed by|see|accept) the (?:terms (?:and conditions )?of the )?{}"),
    (0.7, r"{}"),
)


@cache
def rules() -> tuple[list[tuple[int, float, str, str, re.Pattern]], np.ndarray, list[str]]:
    """All signatures (priority, weight, label, keyword, pattern), and the hashes
    and names of their keywords.  Sentences come first, then forms, then the order
    above."""
    signatures = [(0.95, *sentence) for sentence in SENTENCES] + [
        (weight, label, keyword, form.format(f"(?:{name})")) for weight, form in FORMS for label, keyword, name in LICENCES]
    found = [(i, weight, label, keyword, re.compile(rf"(?<= ){pattern}(?= )"))
             for i, (weight, label, keyword, pattern) in enumerate(signatures)]
    keywords = sorted({r[3] for r in found} | {p.split()[0] for p in BASE_PHRASES} | {"spdx", RESERVED[1]})
    data = np.frombuffer("".join(keywords).encode(), np.uint8)
    ends = np.cumsum([len(k) for k in keywords])
    return found, wh.hashes(data, np.concatenate(([0], ends[:-1])), ends), keywords


IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True


def spdx_matches(words: str) -> list[tuple[int, int, int, float, str]]:
    """Every identifier in the SPDX tags of ``words`` as ``(priority, start, end,
    weight, label)``; no other signature suppresses them."""
    found = []
    for tag in SPDX.finditer(words):
        at = tag.start(1)
        found += [(-1, at + m.start(1), at + m.end(1), 0.98, SPDX_LABELS[m[1]])
                  for m in SPDX_NEXT.finditer(words[at: tag.end(1) + 1])]
    return found


def detect(words: str, present: set[str]) -> tuple[list[tuple[int, str]], list[tuple[int, int, float, str]]]:
    """Base places ``(word, label)`` and accepted matches ``(first word, last word,
    weight, label)`` in words that are joined, led and closed by single spaces."""
    spaces = np.flatnonzero(np.frombuffer(words.encode("utf-32-le"), np.uint32) == 32)
    word_at = lambda place: int(np.searchsorted(spaces, place)) - 1
    base = [(word_at(m.start()), label) for phrase, label in BASE_PHRASES.items() if phrase.split()[0] in present
            for m in re.finditer(rf"(?<= ){phrase}(?= )", words)]
    matches = [(priority, m.start(), m.end(), weight, label) for priority, weight, label, keyword, pattern in rules()[0]
               if keyword in present for m in pattern.finditer(words)]
    matches += spdx_matches(words) if "spdx" in present else []
    accepted: list[tuple[int, int, float, str]] = []
    # By start and falling end, only the farthest end so far can contain a match,
    # separately for each priority that is higher.
    reach: dict[int, int] = {}
    for priority, start, end, weight, label in sorted(matches, key=lambda m: (m[1], -m[2], m[0])):
        if not any(p < priority and far >= end for p, far in reach.items()):
            accepted.append((word_at(start), word_at(end), weight, label))
        reach[priority] = max(end, reach.get(priority, 0))
    if not accepted and RESERVED[1] in present:
        accepted = [(word_at(m.start()), word_at(m.end()), 0.7, RESERVED[0]) for m in re.finditer(rf"(?<= ){RESERVED[2]}(?= )", words)]
    return sorted(base), accepted


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_words", "base_words", "base_names", "matches"]
    _, hashed, keywords = rules()
    order = np.argsort(hashed)
    maybe = np.zeros(1 << 16, bool)
    maybe[hashed >> np.uint64(48)] = True
    for batch in batches:
        for first, data, bounds in wh.chunks(batch.column(1)):
            starts, ends, at = wh.words(data, bounds, IN_WORD)
            key = wh.hashes(data, starts, ends)
            some = np.flatnonzero(maybe[key >> np.uint64(48)])
            place = np.minimum(np.searchsorted(hashed[order], key[some]), len(order) - 1)
            hit = hashed[order][place] == key[some]
            rows = np.searchsorted(at, some[hit], side="right") - 1
            present: dict[int, set[str]] = {}
            for row, k in set(zip(rows.tolist(), order[place[hit]].tolist(), strict=True)):
                present.setdefault(row, set()).add(keywords[k])
            n = len(bounds) - 1
            base, matches = [[] for _ in range(n)], [[] for _ in range(n)]
            for row, known in present.items():
                text = wh.LOWER[data[bounds[row]: bounds[row + 1]]]
                text = re.sub(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+", b" ", b" " + text.tobytes() + b" ").decode("utf-8", "replace")
                base[row], matches[row] = detect(text, known)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, n), pa.array(np.diff(at)),
                pa.array([[w for w, _ in b] for b in base], pa.list_(pa.int64())),
                pa.array([[x for _, x in b] for b in base], pa.list_(pa.string())),
                pa.array([[dict(zip(("first", "last", "weight", "label"), m, strict=True)) for m in ms] for ms in matches],
                         pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("weight", pa.float64()),
                                             ("label", pa.string())])))], names)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named in each document of ``docs (doc_id, text)``.

    Words are runs of characters other than ASCII ones that are neither letters
    nor digits, lower-cased (A-Z) and numbered from 0.  Returns ``doc_id,
    n_words, base_words, base_names, matches``: the places and labels of the base
    phrases, and the accepted matches of the signature rules with first and last
    word, weight and label.  Whole texts are read; NULL and empty texts have no
    words; of equal matches the rule listed first wins; repeated rows stay;
    other columns are ignored."""
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, base_words array<long>, base_names array<string>, "
               "matches array<struct<first:long,last:long,weight:double,label:string>>")


def run_scan_licences(spark: SparkSession, tables_root: str) -> DataFrame:
    """Licence labels of every document, with the first and last base place."""
    return scan_licences(read(spark, tables_root, "documents")).selectExpr(
        "doc_id", "n_words", "cast(size(base_words) as bigint) as n_base",
        "array_min(base_words) as first_word", "array_max(base_words) as last_word",
        "array_join(array_sort(array_distinct(base_names)), ',') as base_labels",
        "array_join(array_sort(array_distinct(concat(base_names, matches.label))), ',') as labels",
        "greatest(if(size(base_words) > 0, 0.7D, 0D), coalesce(array_max(matches.weight), 0D)) as score")
