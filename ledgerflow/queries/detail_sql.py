"""DuckDB equivalents of the extract and detail layer queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from ledgerflow.plans import extracts
from ledgerflow.plans.extracts import FEEDS, UPSERT, Feed
from ledgerflow.queries.shared_sql import cells, changed_rows, parse_number_sql
from ledgerflow.schemas import Field

# (name, regex, strptime pattern) for each supported date format.
_DATE_FORMATS = (
    ("d.M.yyyy", r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
    ("d-M-yyyy", r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    ("M/d/yyyy", r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    ("yyyy-MM-dd", r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ("yyyyMMdd", r"\d{8}", "%Y%m%d"),
)


def _date_format_case_sql(text: str, result_fn: Callable[[str, str], str]) -> str:
    cases = (
        f"WHEN regexp_full_match({text}, ' *{regex} *') THEN {result_fn(name, pattern)}"
        for name, regex, pattern in _DATE_FORMATS
    )
    return f"CASE {' '.join(cases)} END"


def _parse_date_sql(text: str) -> str:
    parsed_date = _date_format_case_sql(
        text, lambda _, pattern: f"try_strptime(trim({text}), '{pattern}')::DATE"
    )
    return f"list_filter([{parsed_date}], lambda d: year(d) > 0)[1]"


def _parse_field_sql(text: str, field: Field) -> str:
    if field.type == "string":
        return text
    return (
        _parse_date_sql(text) if field.type == "date" else parse_number_sql(text, field)
    )


def _any_of_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def _union_feeds_sql(
    build_query: Callable[[Feed], str], feeds: Iterable[Feed] = FEEDS
) -> str:
    return " UNION ALL ".join(f"({build_query(feed)})" for feed in feeds)


def _split_lines_sql(feed: Feed) -> str:
    return f"""(
        SELECT line.*, {cells("line.line_text", ";")} AS cells, coalesce(names, []) AS names
        FROM extract_lines AS line
        LEFT JOIN (SELECT feed, file_id, {cells("line_text", ";")} AS names
                   FROM extract_lines WHERE line_no = 1) USING (feed, file_id)
        WHERE feed = '{feed.name}' AND line_no <> 1 AND line_text <> '')"""


def validated_lines_sql(feed: Feed) -> str:
    """Return SQL for a feed's data lines with their typed values and rejection reason, if any."""
    fields = feed.fields.values()

    def raw_value_sql(header: str, field: Field) -> str:
        cell = f"nullif(cells[list_position(names, '{header}')], '')"
        default = "'0'" if field.name in feed.zero_if_absent else "NULL"
        return f"if('{header}' IN names, {cell}, {default})"

    def parse_failed_sql(checked_fields: Iterable[Field]) -> str:
        return _any_of_sql(
            f"({f.name}_text IS NOT NULL AND {f.name} IS NULL)" for f in checked_fields
        )

    raw_columns = ", ".join(
        f"{raw_value_sql(header, f)} AS {f.name}_text"
        for header, f in feed.fields.items()
    )
    typed_columns = ", ".join(
        f"{_parse_field_sql(f.name + '_text', f)} AS {f.name}" for f in fields
    )
    null_violation = _any_of_sql(f"{f.name} IS NULL" for f in fields if not f.nullable)
    length_violation = _any_of_sql(
        f"length({f.name}) > {f.length}" for f in fields if f.length
    )
    return f"""(
        SELECT *, CASE
            WHEN NOT list_has_all(names, {feed.required_headers}) THEN 'missing_header'
            WHEN len(cells) IS DISTINCT FROM len(names) THEN 'cell_count'
            WHEN {parse_failed_sql(f for f in fields if f.type == "date")} THEN 'bad_date'
            WHEN {parse_failed_sql(f for f in fields if f.type != "date")} THEN 'bad_number'
            WHEN {null_violation} THEN 'null_value'
            WHEN {length_violation} THEN 'too_long' END AS reason
        FROM (SELECT *, {typed_columns} FROM (SELECT *, {raw_columns} FROM {_split_lines_sql(feed)})))"""


def _column_list_sql(feed: Feed) -> str:
    return ", ".join(field.name for field in feed.fields.values())


def _get_value_columns(feed: Feed) -> list[str]:
    return [name for name in feed.table.columns if name not in feed.table.key]


def _feeds_arrived_sql(*feeds: Feed) -> str:
    return " AND ".join(
        f"EXISTS (FROM extract_lines WHERE feed = '{feed.name}')" for feed in feeds
    )


def _deduplicated_rows_sql(feed: Feed) -> str:
    valid_rows = f"SELECT {_column_list_sql(feed)} FROM {validated_lines_sql(feed)} WHERE reason IS NULL"
    latest_first = (
        f"PARTITION BY {', '.join(feed.table.key)} ORDER BY file_id DESC, line_no DESC"
    )
    return (
        f"{valid_rows} QUALIFY row_number() OVER ({latest_first}) = 1"
        if feed.table.key
        else valid_rows
    )


def loaded(feed: Feed) -> str:
    """Return SQL for the target table after loading a feed, limited to the feed's columns."""
    retain_clause = f"WHERE NOT {_feeds_arrived_sql(feed)}"
    if feed.write_mode == UPSERT:
        retain_clause = f"ANTI JOIN delivered USING ({', '.join(feed.table.key)})"
    return f"""
        WITH delivered AS ({_deduplicated_rows_sql(feed)})
        FROM delivered UNION ALL SELECT {_column_list_sql(feed)} FROM {feed.name} {retain_clause}"""


def _size(feed: Feed, is_loaded: str) -> str:
    count_before = f"SELECT count(*) FROM {feed.name}"
    count_after = f"SELECT count(*) FROM ({loaded(feed)})"
    return f"if({is_loaded}, ({count_after}), ({count_before}))"


def _load_summary_sql(feed: Feed) -> str:
    position = FEEDS.index(feed) + 1
    return f"""
        SELECT {position} AS position, '{feed.name}' AS table_name,
               '{feed.write_mode}' AS write_mode, status,
               (SELECT count(*) FROM {feed.name}) AS rows_before,
               if(status = 'SUCCESS', lines - rejects, 0) AS rows_accepted,
               if(status = 'SUCCESS', rejects, 0) AS rows_rejected,
               {_size(feed, "status = 'SUCCESS'")} AS rows_after
        FROM (SELECT count(*) AS lines, count(reason) AS rejects,
                     CASE WHEN {_feeds_arrived_sql(*FEEDS[:position])} THEN 'SUCCESS'
                          WHEN {_feeds_arrived_sql(*FEEDS[: position - 1]) or "true"} THEN 'FAILED'
                          ELSE 'SKIPPED' END AS status
              FROM {validated_lines_sql(feed)})"""


def _load_attempts_sql(feed: Feed) -> str:
    required_feeds = FEEDS[: FEEDS.index(feed) + 1]
    return f"""
        SELECT *, {_size(feed, "loaded")} AS rows_stored FROM (
            SELECT attempt, '{feed.name}' AS table_name,
                   (attempt = 2 OR {extracts.ACCOUNT_FEED not in required_feeds})
                       AND {_feeds_arrived_sql(*required_feeds)} AS loaded
            FROM (VALUES (1), (2)) AS attempts(attempt))"""


def _header_check_sql(feed: Feed) -> str:
    known_headers = list(feed.fields)
    optional_headers = [
        header for header in known_headers if header not in feed.required_headers
    ]

    def header_list_sql(headers: object, condition: str) -> str:
        filtered = f"list_filter({headers}::VARCHAR[], lambda name: {condition})"
        return (
            f"coalesce(array_to_string(list_sort(list_distinct({filtered})), ','), '')"
        )

    return f"""
        SELECT feed, file_id,
               {header_list_sql(feed.required_headers, "name NOT IN names")} AS missing_required,
               {header_list_sql(optional_headers, "name NOT IN names")} AS absent_optional,
               {header_list_sql("names", f"name NOT IN {['', *known_headers]}")} AS unknown_headers,
               missing_required = '' AS loadable, data_lines
        FROM (SELECT feed, file_id,
                     count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines,
                     coalesce(first({cells("line_text", ";")}) FILTER (line_no = 1), []) AS names
              FROM extract_lines WHERE feed = '{feed.name}' GROUP BY ALL)"""


def _date_cells_sql(feed: Feed) -> str:
    date_headers = [
        header for header, field in feed.fields.items() if field.type == "date"
    ]
    return f"""
        SELECT feed, header, cells[list_position(names, header)] AS raw_text
        FROM {_split_lines_sql(feed)}, unnest({date_headers}) AS dates(header)
        WHERE len(cells) = len(names)"""


def _duplicate_keys_sql(feed: Feed) -> str:
    return f"""
        SELECT {", ".join(feed.labelled_key)}, count(*) AS line_count,
               count(DISTINCT file_id) AS file_count,
               count(DISTINCT row({", ".join(_get_value_columns(feed))})) AS distinct_rows,
               max(file_id) AS winning_file_id,
               last(line_no ORDER BY file_id, line_no) AS winning_line_no
        FROM {validated_lines_sql(feed)} WHERE reason IS NULL
        GROUP BY key_id, key_date HAVING count(*) > 1"""


def _change_preview_sql(feed: Feed) -> str:
    changed_columns = ", ".join(
        f"if(delivered.{name} IS DISTINCT FROM stored.{name}, '{name}', NULL)"
        for name in _get_value_columns(feed)
    )
    return f"""
        SELECT {", ".join(feed.labelled_key)},
               CASE WHEN stored.{feed.table.key[0]} IS NULL THEN 'insert'
                    WHEN coalesce({changed_columns}) IS NULL THEN 'unchanged' ELSE 'update' END AS action,
               if(action = 'update', concat_ws(',', {changed_columns}), NULL) AS changed_columns
        FROM ({_deduplicated_rows_sql(feed)}) AS delivered
        LEFT JOIN {feed.name} AS stored USING ({", ".join(feed.table.key)})"""


DETAIL_LAYER_LOAD = _union_feeds_sql(_load_summary_sql)
DETAIL_LOAD_RESUME = _union_feeds_sql(_load_attempts_sql)
BALANCE_UPSERT = loaded(extracts.BALANCE_FEED)
POSTING_RELOAD = loaded(extracts.POSTING_FEED)
ACCOUNT_UPSERT = loaded(extracts.ACCOUNT_FEED)
CURRENCY_UPSERT = loaded(extracts.CURRENCY_FEED)
EXCHANGE_RATE_UPSERT = loaded(extracts.RATE_FEED)
LEDGER_DICTIONARY_RELOAD = loaded(extracts.LEDGER_FEED)
EXTRACT_HEADER_CHECK = _union_feeds_sql(_header_check_sql)
EXTRACT_REPEATED_KEYS = _union_feeds_sql(
    _duplicate_keys_sql, (feed for feed in FEEDS if feed.table.key)
)
UPSERT_CHANGE_PREVIEW = _union_feeds_sql(
    _change_preview_sql, (f for f in FEEDS if f.write_mode == UPSERT)
)

EXTRACT_REJECTS = _union_feeds_sql(lambda feed: f"""
        SELECT feed, file_id, line_no, reason, line_text FROM {validated_lines_sql(feed)}
        WHERE reason IS NOT NULL""")

EXTRACT_DATE_NORMALIZATION = f"""
    SELECT feed, header, raw_text,
           if(parsed_date IS NULL, NULL, {_date_format_case_sql("raw_text", lambda name, _: repr(name))})
               AS date_format,
           parsed_date, cells
    FROM (SELECT *, {_parse_date_sql("raw_text")} AS parsed_date, count(*) AS cells
          FROM ({_union_feeds_sql(_date_cells_sql)}) WHERE raw_text <> '' GROUP BY feed, header, raw_text)"""

POSTING_RELOAD_PREVIEW = f"""
    WITH was AS (SELECT * EXCLUDE (received_at) FROM ft_posting_f), now AS ({POSTING_RELOAD})
    {changed_rows("oper_date")}"""
