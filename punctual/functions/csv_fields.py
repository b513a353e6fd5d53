"""SQL expressions for strict parsing of CSV fields and GTFS values.

Spark's CSV reader and casts are permissive: they repair malformed quoting and accept `1.5` as an
integer or `NaN` as a number. A schedule load must report these errors by line and distinguish a
quoted empty field from null, so lines are split and validated with these expressions instead.
Every function takes and returns SQL strings.
"""

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{8}"
_TIME_PATTERN = r"[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def strip_carriage_return(line: str) -> str:
    """Strip a single trailing carriage return, if present."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def parse_header(line: str) -> str:
    """Parse column names from a header, stripping any BOM and surrounding whitespace."""
    names = rf"split(regexp_replace({line}, r'\A\x{{FEFF}}', ''), ',')"
    return rf"transform({names}, name -> regexp_replace(name, r'(?U)\A\s+|\s+\z', ''))"


def split_raw_fields(line: str) -> str:
    """Split a data line into fields, preserving quotes. Return null if quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {_full_match_sql(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")}
            THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),')
    END"""


def has_unclosed_quote(line: str) -> str:
    """Check whether an otherwise valid line ends in an unterminated quoted field."""
    return _full_match_sql(line, f'(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+')


def unquote_field(field: str) -> str:
    """Unquote and unescape a raw field. An empty field is null unless it was quoted."""
    return f"""CASE
        WHEN startswith({field}, '"')
            THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        WHEN {field} != '' THEN {field}
    END"""


def parse_gtfs_date(text: str) -> str:
    """Parse a strict YYYYMMDD date, returning null if it is invalid."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"if({_full_match_sql(text, _DATE_PATTERN)}, try_cast({iso_date} AS date), NULL)"


def parse_gtfs_seconds(text: str) -> str:
    """Parse H:MM:SS as seconds, or null if invalid. Hours can exceed 24 for overnight trips."""
    hours = f"int(substring_index({text}, ':', 1))"
    seconds = (
        f"{hours} * 3600 + int(substr({text}, -5, 2)) * 60 + int(substr({text}, -2))"
    )
    return f"if({_full_match_sql(text, _TIME_PATTERN)}, {seconds}, NULL)"


def cast_field(text: str, data_type: str) -> str:
    """Cast a field to `data_type`, returning null if the value is invalid.

    Surrounding spaces are trimmed for all types except strings.
    """
    trimmed = f"trim({text})"
    match data_type:
        case "string":
            return text
        case "smallint" | "int":
            return f"if({_full_match_sql(trimmed, _INTEGER_PATTERN)}, try_cast({trimmed} AS {data_type}), NULL)"
        case "double":
            number = f"try_cast({trimmed} AS double)"
            is_finite = f"abs({number}) < double('inf')"
            return f"if({_full_match_sql(trimmed, _DECIMAL_PATTERN)} AND {is_finite}, {number}, NULL)"
        case "boolean":
            return f"CASE {trimmed} WHEN '0' THEN false WHEN '1' THEN true END"
        case "date":
            return parse_gtfs_date(trimmed)
        case "clock":
            return parse_gtfs_seconds(trimmed)
    raise ValueError(f"no CSV form is defined for {data_type}")
