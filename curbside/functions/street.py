"""Street-name keys.

A street profile is an ordered list of global regex rewrites applied after
``upper(trim(x))``. Every rewrite runs as a native ``regexp_replace`` inside
whole-stage codegen, so keys cost no Python at run time. NULL stays NULL.

Whole-word rules use explicit look-arounds instead of ``\\b`` so that any
letter or digit, non-ASCII letters such as ``É`` included, counts as part of a
word on every JVM version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: any Unicode letter, any decimal digit, or underscore.
WORD_CHAR = r"[\p{L}\p{Nd}_]"


def whole_words(*words: str) -> str:
    """Regex that matches any of ``words`` as a whole word."""
    return rf"(?<!{WORD_CHAR})(?:{'|'.join(words)})(?!{WORD_CHAR})"


def at_end(*suffixes: str) -> str:
    """Regex that matches any of ``suffixes`` (each with its leading space) at the end."""
    return "|".join(f"{s}$" for s in suffixes)


# Shared finishing rules of the v-profiles: drop ordinal suffixes right after
# digits (no word boundary), delete . ' / #, collapse runs of spaces.
ORDINALS = (r"(\d+)(ST|ND|RD|TH)", "$1")
PUNCTUATION = (r"[.'/#]", "")
SPACES = (" +", " ")

# Profile v5: camera noise after " @", a bound-direction prefix, street types
# as the last word only, a leading AVENUE, EAST/WEST as initials.
V5_RULES: list[tuple[str, str]] = [
    (" @.*$", ""),
    ("^(NB|SB|EB|WB) ", ""),
    (at_end(" STREET", " STRE", " STR"), " ST"),
    (at_end(" AVENUE", " AVEN", " AVE."), " AVE"),
    (at_end(" PARKWAY", " PKY"), " PKWY"),
    (at_end(" BOULEVARD", " BOULEV", " BLV"), " BLVD"),
    (at_end(" ROAD", " ROA"), " RD"),
    (at_end(" EXPRESSWAY", " EXP"), " EXPY"),
    ("^AVENUE ", "AVE "),
    (whole_words("EAST"), "E"),
    (whole_words("WEST"), "W"),
    ORDINALS,
    PUNCTUATION,
    SPACES,
]

# Profile v6: adds position prefixes, PK and DRIVE, and all four directions.
V6_RULES: list[tuple[str, str]] = [
    (" @.*$", ""),
    ("^(NB|SB|EB|WB|N/S OF|S/S OF|E/S OF|W/S OF|R/O|C/O|OPP|FRONT OF|REAR OF) ", ""),
    (at_end(" STREET", " STRE", " STR"), " ST"),
    (at_end(" AVENUE", " AVEN", " AVE."), " AVE"),
    (at_end(" PARKWAY", " PKY", " PK"), " PKWY"),
    (at_end(" BOULEVARD", " BOULEV", " BLV"), " BLVD"),
    (at_end(" ROAD", " ROA"), " RD"),
    (at_end(" DRIVE", " DRI"), " DR"),
    (whole_words("EAST"), "E"),
    (whole_words("WEST"), "W"),
    (whole_words("NORTH"), "N"),
    (whole_words("SOUTH"), "S"),
    ORDINALS,
    PUNCTUATION,
    SPACES,
]

# Profile v7 (the default): cuts intersections, drops bound and position
# prefixes, applies avenue aliases, then street types as any whole word.
# Alias targets: 6 AVE and SIXTH AVE -> AVE OF THE AMERICAS, 7 AVE -> SEVENTH
# AVE, 8 AVE -> EIGHTH AVE (an alias pinning ADAMS ST to itself changes nothing
# and is left out). Types: EXPRESSWAY, EXP -> EXPY; ROAD -> RD; PLACE -> PL;
# STREET, STRE, STR, SAINT -> ST; AVENUE, AVEN -> AVE; PARKWAY, PKY, PK -> PKWY;
# BOULEVARD, BOULEV, BLV -> BLVD.
INTERSECTION = " (@|&|/| AT | CORNER OF | CONER OF )"
V7_RULES: list[tuple[str, str]] = [
    (f"{INTERSECTION}.*$", ""),
    ("^(NB|SB|EB|WB|N/B|S/B|E/B|W/B|NORTHBOUND|SOUTHBOUND|EASTBOUND|WESTBOUND) ", ""),
    ("^(N/S OF|S/S OF|E/S OF|W/S OF|R/O|C/O|OPP|FRONT OF|REAR OF|F/O|B/O) ", ""),
    (whole_words("6 AVE", "SIXTH AVE"), "AVE OF THE AMERICAS"),
    (whole_words("7 AVE"), "SEVENTH AVE"),
    (whole_words("8 AVE"), "EIGHTH AVE"),
    (whole_words("EXPRESSWAY", "EXP"), "EXPY"),
    (whole_words("ROAD"), "RD"),
    (whole_words("PLACE"), "PL"),
    (whole_words("STREET", "STRE", "STR", "SAINT"), "ST"),
    (whole_words("AVENUE", "AVEN"), "AVE"),
    (whole_words("PARKWAY", "PKY", "PK"), "PKWY"),
    (whole_words("BOULEVARD", "BOULEV", "BLV"), "BLVD"),
    (whole_words("EAST"), "E"),
    (whole_words("WEST"), "W"),
    (whole_words("NORTH"), "N"),
    (whole_words("SOUTH"), "S"),
    ORDINALS,
    PUNCTUATION,
    SPACES,
]

# Street-type and direction words the stop-word profile deletes.
STOPWORDS = [
    "STREET", "ST", "AVENUE", "AVE", "AV", "ROAD", "RD", "PLACE", "PL", "DRIVE",
    "DR", "BLVD", "LANE", "LN", "PKWY", "PKY", "EXPRESSWAY", "EXP", "TER",
    "COURT", "CT", "TH", "ND", "WEST", "EAST", "NORTH", "SOUTH", "W", "E", "N", "S",
]
# The failure report uses the same list without AV and PKY.
FAILURE_STOPWORDS = [w for w in STOPWORDS if w not in ("AV", "PKY")]

PROFILES = {"v5": V5_RULES, "v6": V6_RULES, "v7": V7_RULES}


def fold_rules(c: Column, rules: list[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        c = F.regexp_replace(c, pattern, replacement)
    return c


def stopword_key(c: Column, words: list[str] = STOPWORDS) -> Column:
    """Upper-case, delete the stop words, keep only A-Z, 0-9 and space, trim."""
    c = F.regexp_replace(F.upper(c), whole_words(*words), "")
    return F.trim(F.regexp_replace(c, "[^A-Z0-9 ]", ""))


def street_key(c: Column | str, profile: str = "v7") -> Column:
    """Street key of ``c`` under ``profile``.

    ``basic``: trim, upper-case, keep A-Z, 0-9, hyphen and space.
    ``compact``: keep A-Z and 0-9, then upper-case (lower-case letters vanish).
    ``stopword`` / ``stopword_report``: delete type and direction words.
    ``v5``, ``v6``, ``v7``: ordered rewrite profiles.
    """
    c = F.col(c) if isinstance(c, str) else c
    if profile == "basic":
        return F.regexp_replace(F.upper(F.trim(c)), r"[^A-Z0-9\- ]", "")
    if profile == "compact":
        return F.upper(F.trim(F.regexp_replace(c, "[^A-Z0-9]", "")))
    if profile == "stopword":
        return stopword_key(c, STOPWORDS)
    if profile == "stopword_report":
        return stopword_key(c, FAILURE_STOPWORDS)
    if profile in PROFILES:
        return F.trim(fold_rules(F.upper(F.trim(c)), PROFILES[profile]))
    raise ValueError(f"unknown street profile {profile!r}")
