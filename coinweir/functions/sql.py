"""DuckDB equivalents of the column functions, used in the SQL that cross-checks each query."""

_TIME_PATTERN_TEMPLATE = r"([01]\d|2[0-3]){0}[0-5]\d{0}[0-5]\d"


def time_text(text: str) -> str:
    """Parse a compact or ISO 8601 string as a UTC timestamp with millisecond precision."""
    return rf"""(CASE
        WHEN regexp_full_match({text}, '\d{{8}}T{_TIME_PATTERN_TEMPLATE.format("")}')
        THEN try_strptime({text}, '%Y%m%dT%H%M%S')
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT{_TIME_PATTERN_TEMPLATE.format(":")}(\.\d{{1,9}})?(Z|[+-]\d\d:\d\d)?')
        THEN try_strptime(left({text}, 19), '%Y-%m-%dT%H:%M:%S')
            + to_milliseconds(rpad(regexp_extract({text}, '\.(\d{{1,3}})', 1), 3, '0')::INT)
            - coalesce(try_cast(ltrim(regexp_extract({text}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
                       INTERVAL 0 SECOND)
        END)"""


def epoch_text(text: str) -> str:
    """Parse a string of Unix epoch seconds as a UTC timestamp."""
    return rf"""(CASE WHEN regexp_full_match({text}, '\d{{1,10}}')
        THEN make_timestamp(try_cast({text} AS BIGINT) * 1000000) END)"""


def reading_time(epoch: str = "epoch_seconds", text: str = "update_time") -> str:
    """Parse a Fear and Greed reading's timestamp from ``epoch``, or from ``text`` if ``epoch`` is null."""
    return f"(CASE WHEN {epoch} IS NOT NULL THEN {epoch_text(epoch)} ELSE {time_text(text)} END)"


def iso_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` string as a date; invalid dates become null."""
    return rf"(CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END)"


def nanos_to_timestamp(nanos: str, unit: int = 1000) -> str:
    """Convert Unix epoch nanoseconds to a UTC timestamp, floored to ``unit`` nanoseconds."""
    return f"make_timestamp((({nanos}::HUGEINT - ({nanos} % {unit} + {unit}) % {unit}) // 1000)::BIGINT)"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def parse_double(text: str) -> str:
    """Parse a decimal string as a finite double."""
    return rf"""(CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN {finite_or_null(f"try_cast({text} AS DOUBLE)")} END)"""


def join_distinct(items: str) -> str:
    """Join a list's distinct non-null elements with commas, in first-seen order."""
    return f"""coalesce(list_aggregate(list_filter(
        {items}, lambda item, place: item IS NOT NULL AND list_position({items}, item) = place),
        'string_agg', ','), '')"""


def fear_greed_band(value: str) -> str:
    """Map a Fear and Greed Index value to its band."""
    return f"""(CASE WHEN {value} < 20 THEN 'Extreme fear' WHEN {value} < 40 THEN 'Fear'
        WHEN {value} < 60 THEN 'Neutral' WHEN {value} < 80 THEN 'Greed'
        WHEN {value} >= 80 THEN 'Extreme greed' END)"""


def qualify_latest_per_key(keys: str, first: str = "") -> str:
    """Build a QUALIFY clause keeping each key's latest fetched row, or the one with the highest ``first`` if given."""
    order_prefix = f"{first} DESC, " if first else ""
    return f"""QUALIFY row_number() OVER (
        PARTITION BY {keys} ORDER BY {order_prefix}fetched_at DESC, fetch_id DESC, item_no DESC) = 1"""


def json_field(value: str, key: str) -> str:
    """Extract a JSON object's ``key`` field, converting JSON null to SQL null."""
    return f"""(CASE WHEN json_type({value}, '$."{key}"') <> 'NULL' THEN json_extract({value}, '$."{key}"') END)"""


def json_text(value: str, key: str) -> str:
    """Extract a JSON field as a string."""
    return f"""json_extract_string({value}, '$."{key}"')"""


def json_number(value: str, key: str) -> str:
    """Extract a JSON field as a double, or null if it isn't a JSON number."""
    return f"""(CASE WHEN json_type({value}, '$."{key}"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast({json_text(value, key)} AS DOUBLE) END)"""


def json_whole(value: str, key: str) -> str:
    """Extract a JSON field as a bigint, or null if it isn't an integer that fits in 64 bits."""
    return f"(CASE WHEN {json_number(value, key)} % 1 = 0 THEN try_cast({json_text(value, key)} AS BIGINT) END)"


def json_objects(value: str, key: str) -> str:
    """Extract the objects from a JSON array field, skipping other elements."""
    return f"""list_filter(json_extract({value}, '$."{key}"[*]'), lambda item: json_type(item) = 'OBJECT')"""


def json_fields(extract, value: str, *keys: str) -> str:
    """Build a SELECT list that reads each JSON field with ``extract`` and aliases it to its key."""
    return ", ".join(f'{extract(value, key)} AS "{key}"' for key in keys)
