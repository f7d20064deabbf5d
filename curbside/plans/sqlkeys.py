"""The key rules restated as DuckDB SQL, for checking the Spark jobs.

DuckDB's regex engine has no look-arounds, so whole-word rewrites are
restated over word tokens: the text is split into alternating runs of word
and non-word characters, single words are mapped, and the runs are joined
again. Two-word aliases use explicit neighbour groups and run twice so that
back-to-back occurrences are all rewritten, with a placeholder standing in
for the rewritten text until both passes are done.
"""

from __future__ import annotations

WORD = r"\p{L}\p{Nd}_"
TOKENS = rf"'[{WORD}]+|[^{WORD}]+'"


def _trim(expr: str) -> str:
    """Trim spaces (U+0020) only, as Spark's trim does."""
    return f"trim({expr}, ' ')"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _replace(expr: str, pattern: str, replacement: str, flags: str = "g") -> str:
    return f"regexp_replace({expr}, {_q(pattern)}, {_q(replacement)}, '{flags}')"


def _word_map(expr: str, mapping: list[tuple[list[str], str]]) -> str:
    """Rewrite whole words: each token equal to one of the words becomes its target."""
    cases = " ".join(f"WHEN t IN ({', '.join(_q(w) for w in words)}) THEN {_q(target)}" for words, target in mapping)
    return f"array_to_string(list_transform(regexp_extract_all({expr}, {TOKENS}), lambda t: CASE {cases} ELSE t END), '')"


def _alias(expr: str, phrases: list[str], target: str) -> str:
    """Rewrite whole-word phrases; a placeholder keeps rewritten text from matching again."""
    pattern = _q(rf"(^|[^{WORD}])({'|'.join(phrases)})([^{WORD}]|$)")
    marked = r"'\1' || chr(1) || '\3'"
    once = f"regexp_replace({expr}, {pattern}, {marked}, 'g')"
    twice = f"regexp_replace({once}, {pattern}, {marked}, 'g')"
    return f"replace({twice}, chr(1), {_q(target)})"


def _finish(expr: str) -> str:
    expr = _replace(expr, r"(\d+)(ST|ND|RD|TH)", r"\1")
    expr = _replace(expr, r"[.'/#]", "")
    return _trim(_replace(expr, " +", " "))


def street_v7(col: str) -> str:
    e = f"upper({_trim(col)})"
    e = _replace(e, " (@|&|/| AT | CORNER OF | CONER OF ).*$", "", "")
    e = _replace(e, "^(NB|SB|EB|WB|N/B|S/B|E/B|W/B|NORTHBOUND|SOUTHBOUND|EASTBOUND|WESTBOUND) ", "", "")
    e = _replace(e, "^(N/S OF|S/S OF|E/S OF|W/S OF|R/O|C/O|OPP|FRONT OF|REAR OF|F/O|B/O) ", "", "")
    e = _alias(e, ["6 AVE", "SIXTH AVE"], "AVE OF THE AMERICAS")
    e = _alias(e, ["7 AVE"], "SEVENTH AVE")
    e = _alias(e, ["8 AVE"], "EIGHTH AVE")
    e = _word_map(e, [
        (["EXPRESSWAY", "EXP"], "EXPY"), (["ROAD"], "RD"), (["PLACE"], "PL"),
        (["STREET", "STRE", "STR", "SAINT"], "ST"), (["AVENUE", "AVEN"], "AVE"),
        (["PARKWAY", "PKY", "PK"], "PKWY"), (["BOULEVARD", "BOULEV", "BLV"], "BLVD"),
        (["EAST"], "E"), (["WEST"], "W"), (["NORTH"], "N"), (["SOUTH"], "S"),
    ])
    return _finish(e)


def street_v6(col: str) -> str:
    e = f"upper({_trim(col)})"
    e = _replace(e, " @.*$", "", "")
    e = _replace(e, "^(NB|SB|EB|WB|N/S OF|S/S OF|E/S OF|W/S OF|R/O|C/O|OPP|FRONT OF|REAR OF) ", "", "")
    e = _replace(e, " STREET$| STRE$| STR$", " ST", "")
    e = _replace(e, " AVENUE$| AVEN$| AVE.$", " AVE", "")
    e = _replace(e, " PARKWAY$| PKY$| PK$", " PKWY", "")
    e = _replace(e, " BOULEVARD$| BOULEV$| BLV$", " BLVD", "")
    e = _replace(e, " ROAD$| ROA$", " RD", "")
    e = _replace(e, " DRIVE$| DRI$", " DR", "")
    e = _word_map(e, [(["EAST"], "E"), (["WEST"], "W"), (["NORTH"], "N"), (["SOUTH"], "S")])
    return _finish(e)


def street_v5(col: str) -> str:
    e = f"upper({_trim(col)})"
    e = _replace(e, " @.*$", "", "")
    e = _replace(e, "^(NB|SB|EB|WB) ", "", "")
    e = _replace(e, " STREET$| STRE$| STR$", " ST", "")
    e = _replace(e, " AVENUE$| AVEN$| AVE.$", " AVE", "")
    e = _replace(e, " PARKWAY$| PKY$", " PKWY", "")
    e = _replace(e, " BOULEVARD$| BOULEV$| BLV$", " BLVD", "")
    e = _replace(e, " ROAD$| ROA$", " RD", "")
    e = _replace(e, " EXPRESSWAY$| EXP$", " EXPY", "")
    e = _replace(e, "^AVENUE ", "AVE ", "")
    e = _word_map(e, [(["EAST"], "E"), (["WEST"], "W")])
    return _finish(e)


STOPWORDS_SQL = [
    "STREET", "ST", "AVENUE", "AVE", "AV", "ROAD", "RD", "PLACE", "PL", "DRIVE", "DR", "BLVD", "LANE",
    "LN", "PKWY", "PKY", "EXPRESSWAY", "EXP", "TER", "COURT", "CT", "TH", "ND", "WEST", "EAST", "NORTH",
    "SOUTH", "W", "E", "N", "S",
]


def street_stopword(col: str, report: bool = False) -> str:
    words = [w for w in STOPWORDS_SQL if not (report and w in ("AV", "PKY"))]
    e = _word_map(f"upper({col})", [(words, "")])
    return _trim(_replace(e, "[^A-Z0-9 ]", ""))


def street_basic(col: str) -> str:
    return _replace(f"upper({_trim(col)})", r"[^A-Z0-9\- ]", "")


def street_compact(col: str) -> str:
    return f"upper({_trim(_replace(col, '[^A-Z0-9]', ''))})"


def house_digits(col: str) -> str:
    return _replace(_replace(_trim(col), "[^0-9]", ""), "^0+", "", "")


def house_basic(col: str) -> str:
    return f"upper({_trim(col)})"


def house_compact(col: str) -> str:
    return _replace(col, r"[-\s]", "")


def house_first(col: str) -> str:
    return f"split_part({_trim(col)}, '-', 1)"


def county_v7(col: str) -> str:
    u = f"upper({col})"
    return (
        f"CASE WHEN {u} IN ('K', 'BK', 'KINGS') THEN 'BROOKLYN' "
        f"WHEN {u} IN ('NY', 'MN', 'NEW YORK') THEN 'MANHATTAN' "
        f"WHEN {u} IN ('BX', 'BRONX') THEN 'BRONX' "
        f"WHEN {u} IN ('Q', 'QN', 'QUEENS') THEN 'QUEENS' "
        f"WHEN {u} IN ('R', 'ST') THEN 'STATEN ISLAND' ELSE 'UNKNOWN' END"
    )


def county_v6(col: str) -> str:
    u = f"upper({col})"
    return (
        f"CASE WHEN {u} IN ('K', 'BK', 'KINGS', 'BKLYN') THEN 'BROOKLYN' "
        f"WHEN {u} IN ('NY', 'MN', 'NEW YORK', 'MAN') THEN 'MANHATTAN' "
        f"WHEN {u} IN ('BX', 'BRONX', 'BRON') THEN 'BRONX' "
        f"WHEN {u} IN ('Q', 'QN', 'QUEENS', 'QNS') THEN 'QUEENS' "
        f"WHEN {u} IN ('R', 'ST', 'RICHMOND') THEN 'STATEN ISLAND' ELSE 'UNKNOWN' END"
    )


def county_extended(col: str) -> str:
    u = f"upper({col})"
    return (
        f"CASE WHEN {u} IN ('K', 'BK', 'KINGS', 'KING', 'BKLYN') THEN 'BROOKLYN' "
        f"WHEN {u} IN ('NY', 'MN', 'NEW YORK', 'MAN', 'NYK') THEN 'MANHATTAN' "
        f"WHEN {u} IN ('BX', 'BRONX', 'BRON') THEN 'BRONX' "
        f"WHEN {u} IN ('Q', 'QN', 'QUEENS', 'QNS', 'QNS.') THEN 'QUEENS' "
        f"WHEN {u} IN ('R', 'ST', 'RICHMOND', 'RICH', 'STATEN') THEN 'STATEN ISLAND' ELSE 'UNKNOWN' END"
    )


def county_bronze(col: str) -> str:
    return (
        f"CASE WHEN {col} IN ('K', 'BK', 'Kings') THEN 'Brooklyn' "
        f"WHEN {col} IN ('Q', 'QN', 'Qns', 'Queens') THEN 'Queens' "
        f"WHEN {col} IN ('NY', 'MN', 'Manhattan') THEN 'Manhattan' "
        f"WHEN {col} IN ('BX', 'Bronx') THEN 'Bronx' "
        f"WHEN {col} IN ('R', 'ST', 'Rich', 'Staten Island') THEN 'Staten Island' ELSE 'Other/Unknown' END"
    )


def borough_of_code(col: str) -> str:
    c = f"TRY_CAST({col} AS INTEGER)"
    return (
        f"CASE {c} WHEN 1 THEN 'MANHATTAN' WHEN 2 THEN 'BRONX' WHEN 3 THEN 'BROOKLYN' "
        f"WHEN 4 THEN 'QUEENS' WHEN 5 THEN 'STATEN ISLAND' END"
    )


def strict_coordinate(col: str, group: int) -> str:
    text = f"regexp_extract({col}, 'POINT \\(([-0-9.]+) ([-0-9.]+)\\)', {group})"
    return f"TRY_CAST(NULLIF({text}, '') AS DOUBLE)"


def tolerant_coordinate(col: str, group: int) -> str:
    pattern = r"'POINT\s*\(\s*([-0-9.]+)\s+([-0-9.]+)\s*\)'"
    x = f"TRY_CAST(NULLIF(regexp_extract({col}, {pattern}, 1), '') AS DOUBLE)"
    y = f"TRY_CAST(NULLIF(regexp_extract({col}, {pattern}, 2), '') AS DOUBLE)"
    mine = x if group == 1 else y
    return f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN {mine} END"


def issuer(col: str) -> str:
    return f"CASE WHEN {col} IN ('5', '7', '12', '36') THEN 'CAMERA' ELSE 'OFFICER' END"


def silver_addresses_cte() -> str:
    """Distinct (st_name, h_num_addr, boro_name, longitude, latitude) of address_points."""
    return f"""SELECT DISTINCT {street_v7('full_street_name')} AS st_name,
               {house_digits('house_number')} AS h_num_addr,
               {borough_of_code('boroughcode')} AS boro_name,
               {strict_coordinate('the_geom', 1)} AS longitude,
               {strict_coordinate('the_geom', 2)} AS latitude
        FROM address_points"""


def silver_tickets_cte(source: str = "parking_tickets") -> str:
    """Every ticket row of ``source`` with its v7 keys and issuer type."""
    return f"""SELECT *, {street_v7('street_name')} AS st_name_norm,
               {house_digits('house_number')} AS h_num_norm,
               {county_v7('violation_county')} AS boro_norm,
               {issuer('violation_code')} AS issuer_type
        FROM {source}"""
