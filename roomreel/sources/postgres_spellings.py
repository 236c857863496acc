"""Mappings from PostgreSQL keywords, types and functions to their Spark SQL equivalents.

In templates, `{0}`, `{1}` and so on are placeholders for the arguments.
"""

# Keywords and operators that translate by direct substitution.
TOKEN_REPLACEMENTS = {
    "%S": "?",
    "%%": "%",
    "DOUBLE PRECISION": "DOUBLE",
    "CHARACTER VARYING": "VARCHAR",
    "FETCH FIRST": "LIMIT",
    "FETCH NEXT": "LIMIT",
    "ROW ONLY": "",
    "ROWS ONLY": "",
}

# Regex operators, with the Java regex flags needed to match PostgreSQL's behavior.
REGEX_OPERATORS = {
    "~": ("RLIKE", "s"),
    "~*": ("RLIKE", "siu"),
    "!~": ("NOT RLIKE", "s"),
    "!~*": ("NOT RLIKE", "siu"),
}

# Cast targets without a length or precision. Integer casts go through DECIMAL(38,0) to round instead of truncate.
TYPE_MAPPINGS = {
    **dict.fromkeys(["TEXT", "VARCHAR"], "STRING"),
    **dict.fromkeys(["NUMERIC", "DECIMAL"], "DECIMAL(38,12)"),
    **dict.fromkeys(["FLOAT", "FLOAT8"], "DOUBLE"),
    **dict.fromkeys(["SMALLINT", "INT2"], "DECIMAL(38,0)::SMALLINT"),
    **dict.fromkeys(["INT", "INTEGER", "INT4"], "DECIMAL(38,0)::INT"),
    **dict.fromkeys(["BIGINT", "INT8"], "DECIMAL(38,0)::BIGINT"),
    "BOOL": "BOOLEAN",
}

_SUBSTRING = "substr({0}, greatest({1}, 1), {2} - (greatest({1}, 1) - ({1})))"
_SUBSTRING_TO_END = "substr({0}, if(({1}) < 1, 1, {1}))"
_INTEGER_PART = "(({0}) - ({0}) % 1)"

# Spark SQL templates keyed by PostgreSQL function name and argument count.
FUNCTION_TEMPLATES = {
    ("ARRAY_LENGTH", 2): "if(({1}) = 1, nullif(array_size({0}), 0), NULL)",
    ("ARRAY_TO_STRING", 2): "array_join({0}, {1})",
    ("BTRIM", 2): "trim(BOTH {1} FROM {0})",
    ("LEFT", 2): "left({0}, if(({1}) < 0, length({0}) + ({1}), {1}))",
    ("LOG", 1): "log10({0})",
    ("LTRIM", 2): "trim(LEADING {1} FROM {0})",
    ("RIGHT", 2): "right({0}, if(({1}) < 0, length({0}) + ({1}), {1}))",
    ("RTRIM", 2): "trim(TRAILING {1} FROM {0})",
    ("STARTS_WITH", 2): "startswith({0}, {1})",
    ("STRING_TO_ARRAY", 2): (
        "CASE WHEN ({0}) IS NULL THEN NULL WHEN ({0}) = '' THEN array() WHEN ({1}) = '' THEN array({0}) "
        r"ELSE split({0}, coalesce('\\Q' || ({1}) || '\\E', '')) END"
    ),
    ("STRPOS", 2): "instr({0}, {1})",
    ("SUBSTR", 2): _SUBSTRING_TO_END,
    ("SUBSTR", 3): _SUBSTRING,
    ("SUBSTRING", 2): _SUBSTRING_TO_END,
    ("SUBSTRING", 3): _SUBSTRING,
    ("TO_TIMESTAMP", 1): "timestamp_seconds({0})",
    ("TRIM", 2): "trim(BOTH {1} FROM {0})",
    ("TRUNC", 1): _INTEGER_PART,
    ("TRUNC", 2): "if(({0}) < 0, ceil({0}, {1}), floor({0}, {1}))",
}

# Allowlist of functions with the same semantics in both dialects. Others are rejected even if Spark defines them.
PASSTHROUGH_FUNCTIONS = frozenset("""
    ABS ACOS ASCII ASIN ATAN ATAN2 AVG BIT_AND BIT_LENGTH BIT_OR BOOL_AND BOOL_OR BTRIM CARDINALITY CAST CBRT CEIL
    CEILING CHAR_LENGTH CHARACTER_LENGTH COALESCE CONCAT_WS CORR COS COUNT COVAR_POP COVAR_SAMP CUME_DIST DATE
    DATE_TRUNC DECIMAL DEGREES DENSE_RANK DIV EVERY EXP FIRST_VALUE FLOOR GREATEST GROUPING LAG LAST_VALUE LEAD LEAST
    LENGTH LN LOG LOG10 LOWER LPAD LTRIM MAKE_DATE MAKE_TIMESTAMP MAX MD5 MIN MOD MODE NOW NTH_VALUE NTILE NULLIF
    OCTET_LENGTH OVERLAY PERCENT_RANK PERCENTILE_CONT PERCENTILE_DISC PI POSITION POW POWER RADIANS RANDOM RANK
    REGR_INTERCEPT REGR_R2 REGR_SLOPE REPEAT REPLACE REVERSE ROUND ROW_NUMBER RPAD RTRIM SIGN SIN SPLIT_PART SQRT
    STDDEV STDDEV_POP STDDEV_SAMP STRING_AGG SUM TAN TRANSLATE TRIM UPPER VAR_POP VAR_SAMP VARIANCE WIDTH_BUCKET
    """.split())

# Keywords that precede an operand: a following sign is unary, and a following parenthesis is not a function call.
KEYWORDS = frozenset("""
    ALL AND ANY AS BETWEEN BY CASE CUBE DISTINCT ELSE EXCEPT EXISTS FOR FROM HAVING ILIKE IN INTERSECT JOIN LATERAL
    LIKE LIMIT NOT OFFSET ON OR ROLLUP SELECT SETS SOME THEN UNION USING VALUES WHEN WHERE
    """.split())

# EXTRACT fields that Spark does not support or numbers differently.
EXTRACT_FIELDS = {
    "DOW": "dayofweek({0}) - 1",
    "ISODOW": "weekday({0}) + 1",
    "ISOYEAR": "EXTRACT(YEAROFWEEK FROM {0})",
}

# Templates for the fields of AGE({0}, {1}). A negative day difference borrows from the earlier timestamp's month.
_MONTHS = "timestampdiff(MONTH, {1}, {0})"
_EARLIER = "least({0}, {1})"
_LATER = "greatest({0}, {1})"
_TIME_OF_DAY = "'HHmmssSSSSSS'"
_IS_PARTIAL_DAY = (
    f"date_format({_LATER}, {_TIME_OF_DAY}) < date_format({_EARLIER}, {_TIME_OF_DAY})"
)
_DAY_OF_MONTH_DIFF = f"day({_LATER}) - day({_EARLIER}) - int({_IS_PARTIAL_DAY})"
_DAYS = f"({_DAY_OF_MONTH_DIFF} + if({_DAY_OF_MONTH_DIFF} < 0, day(last_day({_EARLIER})), 0))"
AGE_FIELDS = {
    "YEAR": f"{_MONTHS} DIV 12",
    "MONTH": f"{_MONTHS} % 12",
    "DAY": "if(({0}) < ({1}), -1, 1) * " + _DAYS,
}

# Functions whose second argument is a datetime format, and the Spark equivalent of each format token.
TIME_PARSERS = {"TO_DATE": "to_date", "TO_TIMESTAMP": "to_timestamp"}
TIME_PATTERNS = {
    "YYYY": "yyyy",
    "YY": "yy",
    "Q": "Q",
    "MONTH": "MMMM",
    "MON": "MMM",
    "MM": "MM",
    "DAY": "EEEE",
    "DY": "EEE",
    "DDD": "DDD",
    "DD": "dd",
    "HH24": "HH",
    "HH12": "hh",
    "HH": "hh",
    "MI": "mm",
    "SS": "ss",
    "MS": "SSS",
    "US": "SSSSSS",
    "AM": "a",
    "PM": "a",
}
