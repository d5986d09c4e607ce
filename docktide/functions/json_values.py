"""Extract typed values from loosely typed JSON. Each function takes and returns a SQL expression.

Feeds send numbers as strings, strings as numbers, and placeholders such as "n/a". Values remain variants until
they are cast here, which distinguishes a missing key (SQL null) from a JSON null (variant null). Invalid values
become null, so malformed data cannot fail a job.
"""

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_DIGITS_PATTERN = "[0-9]+"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
# Matches the variant type of an integer that overflows 64 bits.
_LONG_INTEGER_TYPE_PATTERN = "DECIMAL[(](19|[23][0-9]),0[)]"


def parse_wrapped_json(text: str) -> str:
    """Parse ``text`` wrapped in a ``[value, hash]`` array, for use with ``validate_json_object``.

    Spark's parser ignores trailing content after the first value. Inside the wrapper, trailing content either
    makes the array invalid or displaces the hash, so it can be detected.
    """
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def validate_json_object(wrapped: str, text: str) -> str:
    """Return ``wrapped`` if ``text`` is exactly one JSON object, else null. Read its fields with ``get_json_field``."""
    hash_matches = f"try_variant_get({wrapped}, '$[1]', 'bigint') = xxhash64({text})"
    return rf"if({hash_matches} and {text} rlike r'^\s*[{{]', {wrapped}, null)"


def get_json_field(wrapped: str, path: str, sql_type: str = "variant") -> str:
    """Extract the field at a dotted ``path`` from a wrapped object. Unwrapping first would copy the whole object."""
    return f"try_variant_get({wrapped}, '$[0].{path}', '{sql_type}')"


def json_type(value: str) -> str:
    """Return the JSON type name: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    return f"""
        case substring_index(schema_of_variant({value}), '<', 1)
            when 'VOID' then 'null' when 'BOOLEAN' then 'boolean' when 'STRING' then 'string'
            when 'ARRAY' then 'array' when 'OBJECT' then 'object' else 'number' end"""


def _matches(text: str, pattern: str) -> str:
    return rf"{text} rlike r'\A({pattern})\z'"


def _is_integer(value: str) -> str:
    return f"schema_of_variant({value}) = 'BIGINT'"


def _is_number(value: str) -> str:
    return f"substring_index(schema_of_variant({value}), '(', 1) in ('BIGINT', 'DECIMAL', 'DOUBLE')"


def _is_string(value: str, pattern: str | None = None) -> str:
    is_string = f"schema_of_variant({value}) = 'STRING'"
    return (
        f"({is_string} and {_matches(f'string({value})', pattern)})"
        if pattern
        else is_string
    )


def is_truthy(value: str) -> str:
    """Return true unless the value is missing, null, 0 or the empty string."""
    return f"""
        case when {_is_number(value)} then try_cast({value} as double) <> 0
             when {_is_string(value)} then string({value}) <> ''
             else {value} is not null and not is_variant_null({value}) end"""


def as_text(value: str) -> str:
    """Cast a JSON string or integer to a string."""
    is_long_integer = _matches(
        f"schema_of_variant({value})", _LONG_INTEGER_TYPE_PATTERN
    )
    return f"if({_is_integer(value)} or {_is_string(value)} or {is_long_integer}, string({value}), null)"


def as_integer(value: str, sql_type: str = "int") -> str:
    """Cast a JSON integer or digit string to ``sql_type``, returning null on overflow."""
    return f"if({_is_integer(value)} or {_is_string(value, _DIGITS_PATTERN)}, try_cast({value} as {sql_type}), null)"


def as_double(value: str) -> str:
    """Cast a JSON number or decimal string to a double."""
    return f"if({_is_number(value)} or {_is_string(value, _DECIMAL_PATTERN)}, try_cast({value} as double), null)"


def as_epoch_time(value: str) -> str:
    """Convert epoch seconds (a number, truncated, or a digit string) to a timestamp in the years 1 to 9999."""
    seconds = f"try_cast({value} as bigint)"
    in_range = f"{seconds} >= {MIN_EPOCH_SECONDS} and {seconds} <= {MAX_EPOCH_SECONDS}"
    is_epoch = f"{_is_number(value)} or {_is_string(value, _DIGITS_PATTERN)}"
    return f"if(({is_epoch}) and {in_range}, timestamp_seconds({seconds}), null)"
