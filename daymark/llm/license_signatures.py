"""License detection signatures: excerpts from license texts, identifiers, URLs and names.

Patterns are regular expressions over normalized text (lowercase words separated by single spaces), so ``CC-BY 4.0``
becomes ``cc by 4 0``. They match whole words only. ``...`` is a wildcard for up to eight words, and ``licens`` also
matches its British spelling. Labels follow the SPDX identifiers, lowercased and without a trailing ``.0``.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = (
    PUBLIC_DOMAIN := "public-domain",
    PERMISSIVE := "permissive",
    WEAK_COPYLEFT := "weak-copyleft",
    COPYLEFT := "copyleft",
    UNKNOWN := "unknown",
    RESTRICTED := "restricted",
    NON_COMMERCIAL := "non-commercial",
    RESERVED := "reserved",
)


class Evidence(NamedTuple):
    """A signature type, with its priority for resolving overlaps and the confidence that the license applies."""

    name: str
    priority: int
    confidence: float


DENIAL = Evidence("denial", 6, 0.0)
TEXT = Evidence("text", 5, 0.99)
TAG = Evidence("tag", 4, 0.95)
NAME = Evidence("name", 3, 0.85)
FAMILY = Evidence("family", 2, 0.6)
HINT = Evidence("hint", 1, 0.3)


@dataclass(frozen=True)
class Signature:
    """A detection rule. Every ``pattern`` match must contain the word ``keyword``. Denials have no label or terms."""

    name: str
    label: str | None
    terms: str | None
    evidence: Evidence
    keyword: str
    pattern: str


def build_signatures(
    label: str | None, terms: str | None, *rules: tuple[Evidence, str, str]
) -> list[Signature]:
    """Build the signatures for a license from ``(evidence, keyword, pattern)`` tuples."""
    return [
        Signature(
            f"{label or 'none'}/{evidence.name}-{number}",
            label,
            terms,
            evidence,
            keyword,
            _expand_pattern(pattern),
        )
        for number, (evidence, keyword, pattern) in enumerate(rules, start=1)
    ]


def _expand_pattern(pattern: str) -> str:
    return re.sub(r"\blicens", "licen[cs]", pattern).replace(" ...", "( [^ ]+){0,8}?")


def _version_pattern(major: int, minor: int = 0) -> str:
    """Build a version regex that matches, for example, ``2``, ``v2.0`` or ``version 2``, but not a prefix of ``2.1``."""
    return f"(version |ver |v |v)?{major}" + (
        f" {minor}" if minor else "( 0|(?! [0-9] ))"
    )


def _gnu_signatures(
    label: str, terms: str, title: str, acronym: str, major: int, minor: int = 0
) -> list[Signature]:
    """Build the signatures for one version of a GNU license."""
    name = f"(gnu )?{title} public license"
    version = _version_pattern(major, minor)
    version_suffix = "( only| or later| or any later version)?"
    return build_signatures(
        label,
        terms,
        (
            TEXT,
            "foundation",
            f"{name} as published by the free software foundation (either )?{version}",
        ),
        (TAG, acronym, f"gnu org licenses (old licenses )?{acronym} {major} {minor}"),
        (NAME, "public", f"{name} ({acronym} )?{version}{version_suffix}"),
        (
            NAME,
            "gnu",
            f"version {major}{f' {minor}' if minor else '( 0)?'} of the gnu {title} public license",
        ),
        (NAME, acronym, f"(gnu )?{acronym} (license )?{version}{version_suffix}"),
        (
            NAME,
            f"{acronym}v{major}",
            f"(gnu )?{acronym}v{major}" + (f" {minor}" if minor else "(?! 1 )"),
        ),
    )


def _creative_commons_signatures(
    code: str, terms: str, conditions: str = ""
) -> list[Signature]:
    """Build the signatures for the Creative Commons license identified by ``code``, such as ``by nc``."""
    return build_signatures(
        f"cc-{code.replace(' ', '-')}",
        terms,
        (TAG, "creativecommons", f"creativecommons org licenses {code}{_CC_VERSION}"),
        (NAME, "cc", f"cc {code}{_CC_VERSION}"),
        (NAME, "commons", f"creative commons (license )?{code}{_CC_VERSION}"),
        (
            NAME,
            "attribution",
            f"(creative commons|cc) (license )?attribution{conditions}{_CC_VERSION}",
        ),
        (
            NAME,
            "attribution",
            f"attribution{conditions} [1-4] [05] (international|unported|generic)",
        ),
    )


_CC_VERSION = "( [1-4] [05])?"
_NC = " non ?commercial"
_SA = " share ?alike"
_ND = " no ?deriv(s|atives|ative works)"
_GRANTED = "(licensed|released|distributed|published|provided|available)"

# Literal patterns for the most common license notices.
CORE_SIGNATURES = [
    Signature("mit/core", "mit", PERMISSIVE, NAME, "mit", "under the mit license"),
    Signature(
        "apache-2/core",
        "apache-2",
        PERMISSIVE,
        NAME,
        "apache",
        "apache license version 2",
    ),
    Signature("cc-by-nc/core", "cc-by-nc", NON_COMMERCIAL, NAME, "nc", "cc by nc"),
]

# Denial patterns overlap the license name that follows, so their higher priority suppresses that match.
_DENIALS = build_signatures(
    None,
    None,
    (DENIAL, "not", f"not {_GRANTED} under (the terms of )?(the |an? )?[^ ]+"),
    (DENIAL, "longer", f"no longer {_GRANTED} under (the terms of )?(the |an? )?[^ ]+"),
    (DENIAL, "formerly", f"formerly {_GRANTED} under (the |an? )?[^ ]+"),
    (DENIAL, "previously", f"previously {_GRANTED} under (the |an? )?[^ ]+"),
    (DENIAL, "domain", "not (yet )?in the public domain"),
    (DENIAL, "incompatible", "incompatible with the (gnu|a?gpl(v[23])?)"),
    (
        DENIAL,
        "compatible",
        "compatible with the (gnu|a?gpl(v[23])?)|gpl(v[23])? compatible",
    ),
)

_PUBLIC_DOMAIN = [
    *build_signatures(
        "cc0-1",
        PUBLIC_DOMAIN,
        (
            TEXT,
            "affirmer",
            "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
        ),
        (
            TEXT,
            "waived",
            "ha(s|ve) waived all copyright and related or neighbou?ring rights",
        ),
        (TAG, "publicdomain", "creativecommons org publicdomain zero( 1 0)?"),
        (
            NAME,
            "cc0",
            "(creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?",
        ),
        (NAME, "zero", "(creative commons|cc) zero"),
    ),
    *build_signatures(
        "unlicense",
        PUBLIC_DOMAIN,
        (
            TEXT,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
        (NAME, "unlicense", "(the|identifier|license) unlicense|unlicense org"),
    ),
    *build_signatures(
        "pddl-1",
        PUBLIC_DOMAIN,
        (
            NAME,
            "dedication",
            "(open data commons )?public domain dedication (and )?license",
        ),
        (NAME, "pddl", "(odc|licenses) pddl|pddl 1 0"),
    ),
    *build_signatures(
        "blessing",
        PUBLIC_DOMAIN,
        (TEXT, "blessing", "in place of a legal notice here is a blessing"),
    ),
    *build_signatures("wtfpl", PUBLIC_DOMAIN, (NAME, "wtfpl", "wtfpl")),
    *build_signatures(
        "public-domain",
        PUBLIC_DOMAIN,
        (TAG, "publicdomain", "creativecommons org publicdomain mark"),
        (
            NAME,
            "domain",
            "(released|placed|dedicated|put) (into|in|to) the public domain",
        ),
        (
            NAME,
            "government",
            "work of the (united states|u s|us) (federal )?government ... not subject to copyright",
        ),
        (
            FAMILY,
            "domain",
            "this (work|file|code|software|image|text|book) is in the public domain",
        ),
        (FAMILY, "restrictions", "no known copyright restrictions"),
        (FAMILY, "gemeinfrei", "(werk|datei|text) ist gemeinfrei"),
    ),
]

_PERMISSIVE = [
    *build_signatures(
        "mit",
        PERMISSIVE,
        (
            TEXT,
            "furnished",
            "software is furnished to do so subject to the following conditions the above copyright",
        ),
        (
            TEXT,
            "substantial",
            "this permission notice ... shall be included in all copies or substantial portions",
        ),
        (
            TAG,
            "mit",
            "(spdx license identifier|opensource org licenses?|license osi approved) mit(?! 0 )",
        ),
        (NAME, "mit", "(mit|mit x11|mit style) licensed?"),
        (NAME, "expat", "expat license"),
        (FAMILY, "mit", f"(license|{_GRANTED} under) mit"),
    ),
    *build_signatures(
        "mit-0",
        PERMISSIVE,
        (
            TEXT,
            "furnished",
            "software is furnished to do so the software is provided as is",
        ),
        (
            NAME,
            "mit",
            "mit no attribution|mit 0 license|(license|identifier|under) mit 0",
        ),
    ),
    *build_signatures(
        "x11",
        PERMISSIVE,
        (
            TEXT,
            "consortium",
            "the name of the x consortium shall not be used in advertising",
        ),
        (NAME, "x11", "x11 license"),
    ),
    *build_signatures(
        "apache-2",
        PERMISSIVE,
        (
            TEXT,
            "reproduction",
            "for use reproduction and distribution as defined by sections 1 through 9",
        ),
        (
            TAG,
            "apache",
            "apache org licenses license 2 0|spdx license identifier apache 2 0",
        ),
        (NAME, "apache", f"apache (software |public )?license {_version_pattern(2)}"),
        (
            NAME,
            "apache",
            f"apache {_version_pattern(2)} licensed?|(license|under|under the|or|and) apache {_version_pattern(2)}",
        ),
        (NAME, "asl", f"asl {_version_pattern(2)} license"),
    ),
    *build_signatures(
        "apache-1.1",
        PERMISSIVE,
        (NAME, "apache", f"apache (software )?license {_version_pattern(1, 1)}"),
    ),
    *build_signatures(
        "apache", PERMISSIVE, (FAMILY, "apache", "apache (software |style )?licensed?")
    ),
    *build_signatures(
        "bsd-4-clause",
        PERMISSIVE,
        (
            TEXT,
            "advertising",
            "all advertising materials mentioning features or use of this software must display",
        ),
        (NAME, "bsd", "bsd 4 clause|(4|four) clause bsd|original bsd license"),
    ),
    *build_signatures(
        "bsd-3-clause",
        PERMISSIVE,
        (TEXT, "neither", "provided with the distribution (3 )?neither the names? of"),
        (
            NAME,
            "bsd",
            "bsd 3 clause|(3|three) clause bsd|(new|modified|revised) bsd license",
        ),
    ),
    *build_signatures(
        "bsd-2-clause",
        PERMISSIVE,
        (
            TEXT,
            "materials",
            "other materials provided with the distribution this software is provided",
        ),
        (NAME, "bsd", "bsd 2 clause|(2|two) clause bsd|simplified bsd license"),
        (NAME, "freebsd", "freebsd license"),
    ),
    *build_signatures(
        "0bsd",
        PERMISSIVE,
        (
            TEXT,
            "fee",
            "with or without fee is hereby granted the software is provided as is",
        ),
        (NAME, "0bsd", "0bsd"),
        (NAME, "bsd", "zero clause bsd|bsd zero clause"),
    ),
    *build_signatures(
        "bsd",
        PERMISSIVE,
        (FAMILY, "bsd", "bsd (style |like |type )?licensed?|license bsd"),
    ),
    *build_signatures(
        "isc",
        PERMISSIVE,
        (
            TEXT,
            "fee",
            "for any purpose with or without fee is hereby granted provided that the above copyright",
        ),
        (NAME, "isc", "isc licensed?|(license|identifier) isc"),
    ),
    *build_signatures(
        "zlib",
        PERMISSIVE,
        (
            TEXT,
            "misrepresented",
            "the origin of this software must not be misrepresented you must not claim",
        ),
        (NAME, "zlib", "zlib (libpng )?license|(license|identifier) zlib"),
    ),
    *build_signatures(
        "bsl-1",
        PERMISSIVE,
        (
            TEXT,
            "organization",
            "free of charge to any person or organization obtaining a copy of the software",
        ),
        (NAME, "boost", "boost software license|boost org license 1 0"),
        (NAME, "bsl", "bsl 1 0"),
    ),
    *build_signatures(
        "psf-2",
        PERMISSIVE,
        (
            TEXT,
            "psf",
            "psf hereby grants licensee a nonexclusive royalty free world wide license",
        ),
        (NAME, "python", "python software foundation license"),
    ),
    *build_signatures(
        "postgresql",
        PERMISSIVE,
        (
            TEXT,
            "agreement",
            "for any purpose without fee and without a written agreement is hereby granted",
        ),
        (NAME, "postgresql", "postgresql license"),
    ),
    *build_signatures(
        "ncsa",
        PERMISSIVE,
        (TEXT, "deal", "to deal with the software without restriction"),
        (NAME, "ncsa", "(university of illinois )?ncsa (open source )?license"),
    ),
    *build_signatures(
        "openssl",
        PERMISSIVE,
        (TEXT, "openssl", "includes software developed by the openssl project"),
        (NAME, "openssl", "openssl license"),
    ),
    *build_signatures(
        "beerware",
        PERMISSIVE,
        (TEXT, "beer", "you can buy me a beer in return|beer ware license"),
        (NAME, "beerware", "beerware"),
    ),
    *build_signatures(
        "odc-by-1",
        PERMISSIVE,
        (NAME, "attribution", "open data commons attribution license"),
        (NAME, "odc", "odc by"),
    ),
    *build_signatures(
        "ogl",
        PERMISSIVE,
        (
            TAG,
            "nationalarchives",
            "nationalarchives gov uk doc open government license",
        ),
        (NAME, "government", "open government license"),
    ),
    *build_signatures(
        "afl",
        PERMISSIVE,
        (NAME, "academic", "academic free license"),
        (NAME, "afl", "afl (2 1|3 0)"),
    ),
    *build_signatures(
        "artistic-2",
        PERMISSIVE,
        (NAME, "artistic", f"artistic license {_version_pattern(2)}|artistic 2 0"),
    ),
    *build_signatures(
        "artistic",
        PERMISSIVE,
        (NAME, "perl", "under the same terms as perl (5 )?itself"),
        (FAMILY, "artistic", "(under|terms of) the (perl )?artistic license"),
    ),
    *build_signatures(
        "cdla-permissive",
        PERMISSIVE,
        (NAME, "permissive", "(community data license agreement|cdla) permissive"),
    ),
    *build_signatures(
        "blueoak-1",
        PERMISSIVE,
        (NAME, "oak", "blue oak model license"),
        (NAME, "blueoak", "blueoak 1 0"),
    ),
    *build_signatures(
        "curl", PERMISSIVE, (NAME, "curl", "curl license|license identifier curl")
    ),
    *build_signatures(
        "dl-de-by-2",
        PERMISSIVE,
        (NAME, "datenlizenz", "datenlizenz deutschland namensnennung"),
    ),
    *build_signatures(
        "ecl-2", PERMISSIVE, (NAME, "educational", "educational community license")
    ),
    *build_signatures(
        "etalab-2",
        PERMISSIVE,
        (NAME, "ouverte", "license ouverte"),
        (NAME, "etalab", "etalab 2 0"),
    ),
    *build_signatures(
        "fsfap",
        PERMISSIVE,
        (TEXT, "royalty", "are permitted in any medium without royalty provided"),
    ),
    *build_signatures(
        "ftl", PERMISSIVE, (NAME, "freetype", "freetype (project )?license")
    ),
    *build_signatures(
        "hpnd",
        PERMISSIVE,
        (NAME, "historical", "historical permission notice and disclaimer"),
    ),
    *build_signatures("icu", PERMISSIVE, (NAME, "icu", "icu license")),
    *build_signatures(
        "ijg",
        PERMISSIVE,
        (TEXT, "jpeg", "based in part on the work of the independent jpeg group"),
    ),
    *build_signatures(
        "libpng", PERMISSIVE, (NAME, "png", "png reference library license")
    ),
    *build_signatures(
        "lppl",
        PERMISSIVE,
        (NAME, "latex", "latex project public license"),
        (NAME, "lppl", "lppl 1 3c?"),
    ),
    *build_signatures(
        "ms-pl",
        PERMISSIVE,
        (NAME, "microsoft", "microsoft (public|permissive) license"),
    ),
    *build_signatures(
        "mulanpsl-2",
        PERMISSIVE,
        (NAME, "mulan", "mulan (psl|permissive software license)"),
    ),
    *build_signatures(
        "oldap", PERMISSIVE, (NAME, "openldap", "openldap public license")
    ),
    *build_signatures(
        "php-3", PERMISSIVE, (NAME, "php", "(version 3 01? of )?the php license")
    ),
    *build_signatures(
        "ruby",
        PERMISSIVE,
        (NAME, "ruby", "ruby (s )?license|under the same terms as ruby"),
    ),
    *build_signatures(
        "unicode", PERMISSIVE, (NAME, "unicode", "unicode (inc )?license( agreement)?")
    ),
    *build_signatures(
        "upl-1", PERMISSIVE, (NAME, "permissive", "universal permissive license")
    ),
    *build_signatures(
        "w3c",
        PERMISSIVE,
        (NAME, "w3c", "w3c (software |document )(and document )?(notice and )?license"),
    ),
    *build_signatures("zpl", PERMISSIVE, (NAME, "zope", "zope public license")),
    *_creative_commons_signatures("by", PERMISSIVE),
]

_WEAK_COPYLEFT = [
    *_gnu_signatures("lgpl-3", WEAK_COPYLEFT, "lesser (gnu )?general", "lgpl", 3),
    *_gnu_signatures("lgpl-2.1", WEAK_COPYLEFT, "lesser (gnu )?general", "lgpl", 2, 1),
    *_gnu_signatures("lgpl-2", WEAK_COPYLEFT, "(lesser|library) general", "lgpl", 2),
    *build_signatures(
        "lgpl",
        WEAK_COPYLEFT,
        (FAMILY, "general", "(gnu )?(lesser|library) (gnu )?general public license"),
        (FAMILY, "lgpl", "lgpl"),
    ),
    *build_signatures(
        "mpl-2",
        WEAK_COPYLEFT,
        (TEXT, "mpl", "if a copy of the mpl was not distributed with this file"),
        (NAME, "mozilla", f"mozilla public license {_version_pattern(2)}"),
        (NAME, "mpl", f"mpl {_version_pattern(2)}"),
    ),
    *build_signatures(
        "mpl-1.1",
        WEAK_COPYLEFT,
        (NAME, "mozilla", f"mozilla public license {_version_pattern(1, 1)}"),
        (NAME, "mpl", f"mpl {_version_pattern(1, 1)}"),
    ),
    *build_signatures(
        "mpl", WEAK_COPYLEFT, (FAMILY, "mozilla", "mozilla public license")
    ),
    *build_signatures(
        "epl-2",
        WEAK_COPYLEFT,
        (NAME, "eclipse", f"eclipse public license {_version_pattern(2)}"),
        (NAME, "epl", "epl (2 0|v20)"),
    ),
    *build_signatures(
        "epl-1",
        WEAK_COPYLEFT,
        (NAME, "eclipse", f"eclipse public license {_version_pattern(1)}"),
        (NAME, "epl", "epl (1 0|v10)"),
    ),
    *build_signatures(
        "epl", WEAK_COPYLEFT, (FAMILY, "eclipse", "eclipse public license")
    ),
    *build_signatures(
        "cddl",
        WEAK_COPYLEFT,
        (NAME, "development", "common development and distribution license"),
        (NAME, "cddl", "cddl (1 [01]|license|header start)"),
    ),
    *build_signatures(
        "ofl-1.1",
        WEAK_COPYLEFT,
        (
            TEXT,
            "font",
            "neither the font software nor any of its individual components",
        ),
        (NAME, "font", "(sil )?open font license"),
        (NAME, "ofl", "sil (org )?ofl|ofl 1 1"),
    ),
    *build_signatures(
        "apsl", WEAK_COPYLEFT, (NAME, "apple", "apple public source license")
    ),
    *build_signatures("cecill-c", WEAK_COPYLEFT, (NAME, "cecill", "cecill c")),
    *build_signatures(
        "cpal-1",
        WEAK_COPYLEFT,
        (NAME, "attribution", "common public attribution license"),
    ),
    *build_signatures(
        "cpl-1", WEAK_COPYLEFT, (NAME, "common", "common public license")
    ),
    *build_signatures(
        "erlpl-1.1", WEAK_COPYLEFT, (NAME, "erlang", "erlang public license")
    ),
    *build_signatures("ipl-1", WEAK_COPYLEFT, (NAME, "ibm", "ibm public license")),
    *build_signatures(
        "ms-rl", WEAK_COPYLEFT, (NAME, "reciprocal", "microsoft reciprocal license")
    ),
    *build_signatures(
        "npl", WEAK_COPYLEFT, (NAME, "netscape", "netscape public license")
    ),
]

_COPYLEFT = [
    *_gnu_signatures("agpl-3", COPYLEFT, "affero (gnu )?general", "agpl", 3),
    *build_signatures(
        "agpl",
        COPYLEFT,
        (FAMILY, "affero", "(gnu )?affero ((gnu )?general public license|gpl)"),
        (FAMILY, "agpl", "agpl"),
    ),
    *_gnu_signatures("gpl-3", COPYLEFT, "general", "gpl", 3),
    *_gnu_signatures("gpl-2", COPYLEFT, "general", "gpl", 2),
    *_gnu_signatures("gpl-1", COPYLEFT, "general", "gpl", 1),
    *build_signatures(
        "gpl",
        COPYLEFT,
        (FAMILY, "gnu", "gnu (general )?public license"),
        (FAMILY, "gpl", "(gnu|license|under|under the) gpl|gpl licensed?"),
    ),
    *build_signatures(
        "gfdl",
        COPYLEFT,
        (TEXT, "invariant", "with no invariant sections ... front cover texts"),
        (NAME, "documentation", "gnu free documentation license"),
        (NAME, "gfdl", "gfdl"),
    ),
    *build_signatures(
        "eupl",
        COPYLEFT,
        (NAME, "european", "european union public license"),
        (NAME, "eupl", "eupl"),
    ),
    *build_signatures(
        "odbl-1",
        COPYLEFT,
        (NAME, "database", "(open data commons )?open database license"),
        (NAME, "odbl", "odbl"),
    ),
    *build_signatures(
        "cdla-sharing",
        COPYLEFT,
        (NAME, "sharing", "(community data license agreement|cdla) sharing"),
    ),
    *build_signatures("cecill", COPYLEFT, (FAMILY, "cecill", "cecill")),
    *build_signatures(
        "cern-ohl", COPYLEFT, (NAME, "cern", "cern (open hardware license|ohl)")
    ),
    *build_signatures(
        "lal", COPYLEFT, (NAME, "art", "free art license|license art libre")
    ),
    *build_signatures(
        "osl",
        COPYLEFT,
        (NAME, "software", "the open software license"),
        (NAME, "osl", "osl (2 1|3 0)"),
    ),
    *build_signatures("qpl-1", COPYLEFT, (NAME, "q", "q public license")),
    *build_signatures(
        "rpl", COPYLEFT, (NAME, "reciprocal", "reciprocal public license")
    ),
    *build_signatures(
        "sleepycat", COPYLEFT, (NAME, "sleepycat", "sleepycat (public )?license")
    ),
    *_creative_commons_signatures("by sa", COPYLEFT, _SA),
]

_RESTRICTED = [
    *build_signatures(
        "busl-1.1",
        RESTRICTED,
        (TEXT, "anniversary", "effective on the change date or the fourth anniversary"),
        (NAME, "business", "business source license"),
        (NAME, "busl", "busl 1 1"),
    ),
    *build_signatures(
        "sspl-1",
        RESTRICTED,
        (NAME, "server", "server side public license"),
        (NAME, "sspl", "sspl"),
    ),
    *build_signatures(
        "commons-clause",
        RESTRICTED,
        (
            TEXT,
            "sell",
            "the license does not grant to you the right to sell the software",
        ),
        (NAME, "commons", "commons clause"),
    ),
    *build_signatures(
        "openrail",
        RESTRICTED,
        (NAME, "openrail", "openrail"),
        (NAME, "rail", "(creativeml|bigscience|bigcode) (open )?rail"),
    ),
    *build_signatures(
        "elastic",
        RESTRICTED,
        (NAME, "elastic", "elastic license|identifier elastic 2 0"),
    ),
    *build_signatures(
        "fsl", RESTRICTED, (NAME, "functional", "functional source license")
    ),
    *build_signatures(
        "gutenberg", RESTRICTED, (NAME, "gutenberg", "project gutenberg (tm )?license")
    ),
    *build_signatures(
        "hippocratic", RESTRICTED, (NAME, "hippocratic", "hippocratic license")
    ),
    *build_signatures(
        "json",
        RESTRICTED,
        (TEXT, "evil", "the software shall be used for good not evil"),
    ),
    *build_signatures(
        "polyform",
        RESTRICTED,
        (NAME, "polyform", "polyform (shield|perimeter|strict|small business)"),
    ),
    *_creative_commons_signatures("by nd", RESTRICTED, _ND),
]

_NON_COMMERCIAL = [
    *_creative_commons_signatures("by nc", NON_COMMERCIAL, _NC),
    *_creative_commons_signatures("by nc sa", NON_COMMERCIAL, _NC + _SA),
    *_creative_commons_signatures("by nc nd", NON_COMMERCIAL, _NC + _ND),
    *build_signatures(
        "polyform-noncommercial",
        NON_COMMERCIAL,
        (NAME, "polyform", "polyform non ?commercial"),
    ),
    *build_signatures(
        "prosperity", NON_COMMERCIAL, (NAME, "prosperity", "prosperity public license")
    ),
    *build_signatures(
        "non-commercial",
        NON_COMMERCIAL,
        (
            FAMILY,
            "only",
            "for (personal (and )?)?non ?commercial (research |educational )?(use|purposes) only",
        ),
        (
            FAMILY,
            "commercial",
            "(may|must|shall) not be used for (any )?commercial (purposes?|gain)",
        ),
        (
            FAMILY,
            "commercial",
            "commercial use is (strictly )?(prohibited|forbidden|not permitted|not allowed)",
        ),
        (FAMILY, "academic", "for academic (research )?(use|purposes) only"),
    ),
]

_RESERVED = [
    *build_signatures(
        "all-rights-reserved",
        RESERVED,
        # Exclude BSD licenses, which start with this phrase but then grant the rights.
        (
            FAMILY,
            "reserved",
            "all rights reserved(?! (redistribution and use|use of this source code is governed) )",
        ),
        (FAMILY, "vorbehalten", "alle rechte vorbehalten"),
        (FAMILY, "droits", "tous droits r(é|É|e)serv(é|É|e)s"),
        (FAMILY, "reservados", "todos (los derechos|os direitos) reservados"),
        (FAMILY, "riservati", "tutti i diritti (sono )?riservati"),
        (FAMILY, "voorbehouden", "alle rechten voorbehouden"),
    ),
    *build_signatures(
        "proprietary",
        RESERVED,
        (TEXT, "reproduced", "no part of this [^ ]+ may be reproduced"),
        (
            TEXT,
            "prohibited",
            "unauthori[sz]ed (copying|reproduction|distribution|use) ... is (strictly )?prohibited",
        ),
        (
            TEXT,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            NAME,
            "proprietary",
            "proprietary and confidential|confidential and proprietary|license proprietary",
        ),
        (
            NAME,
            "written",
            "(reproduced|copied|distributed) ... without (the )?(prior|express) written permission",
        ),
        (FAMILY, "agreement", "end user license agreement"),
    ),
    *build_signatures(
        "no-training",
        RESERVED,
        (
            NAME,
            "mining",
            "rights ... reserved including (those |rights )?for text and data mining",
        ),
        (
            NAME,
            "train",
            "(may|must|shall) not be used to train ... (models?|artificial intelligence)",
        ),
        (TAG, "noai", "robots content noai|noai noimageai"),
        (TAG, "tdm", "tdm reservation (content )?1"),
    ),
]

_UNKNOWN = [
    *build_signatures("cc", UNKNOWN, (FAMILY, "commons", "creative commons licensed?")),
    *build_signatures(
        "unknown",
        UNKNOWN,
        (HINT, "spdx", "spdx license identifier [^ ]+"),
        (
            HINT,
            "under",
            f"{_GRANTED} under (the terms of )?(the|an?)( [^ ]+){{1,4}}? license",
        ),
    ),
]

SIGNATURES = [
    *CORE_SIGNATURES,
    *_DENIALS,
    *_PUBLIC_DOMAIN,
    *_PERMISSIVE,
    *_WEAK_COPYLEFT,
    *_COPYLEFT,
    *_RESTRICTED,
    *_NON_COMMERCIAL,
    *_RESERVED,
    *_UNKNOWN,
]
