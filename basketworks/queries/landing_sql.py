"""DuckDB SQL for the expected results of the landing zone jobs."""

from basketworks.queries.common_sql import RETAIL_SELECT_LIST
from basketworks.schemas import RETAIL_COLUMNS

# Match a percent-encoded UTF-8 character, its longest well-formed prefix, or a literal character.
_CONTINUATION_BYTE_PATTERN = "(?:%[89AB][0-9A-F])"
_KEY_SEGMENT_PATTERN = (
    f"(?is)%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE_PATTERN}?"
    f"|%E0(?:%[AB][0-9A-F]{_CONTINUATION_BYTE_PATTERN}?)?|%ED(?:%[89][0-9A-F]{_CONTINUATION_BYTE_PATTERN}?)?|%E[0-9A-F]{_CONTINUATION_BYTE_PATTERN}{{0,2}}"
    f"|%F0(?:%[9AB][0-9A-F]{_CONTINUATION_BYTE_PATTERN}{{0,2}})?|%F4(?:%8[0-9A-F]{_CONTINUATION_BYTE_PATTERN}{{0,2}})?|%F[1-3]{_CONTINUATION_BYTE_PATTERN}{{0,3}}"
    "|%[0-9A-F]{2}|."
)


def _json_string_sql(path: str) -> str:
    is_string = f"json_type(listing -> place, '$.{path}') = 'VARCHAR'"
    return f"if({is_string}, listing -> place ->> '$.{path}', NULL)"


RECORDS_CTE = f"""
notices AS (
    SELECT notice_id, received_at,
        try(json_type(payload)) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        try(json_extract(payload, '$.Records')) AS listing,
        if(json_type(listing) = 'ARRAY', json_array_length(listing), 0)::BIGINT AS n_records,
        is_object AND coalesce(listing::VARCHAR, 'null') IN ('null', '[]', '{{}}', '""') AS is_empty
    FROM arrival_notices
),
records AS (
    SELECT notice_id, received_at, is_empty, if(n_records > 0, place, NULL)::INT AS record_pos,
        {_json_string_sql("s3.bucket.name")} AS bucket,
        array_to_string(list_transform(
            regexp_extract_all(replace({_json_string_sql("s3.object.key")}, '+', ' '),
                '{_KEY_SEGMENT_PATTERN}'),
            lambda piece: if(length(piece) = 1, piece, coalesce(try(url_decode(piece)), chr(65533)))
        ), '') AS object_key,
        's3://' || bucket || '/' || object_key AS uri
    FROM (SELECT *, unnest(range(greatest(n_records, 1))) AS place FROM notices)
)"""

FILES_CTE = """
files AS (
    SELECT * EXCLUDE (content), octet_length(content) AS size_bytes, try(decode(content)) AS text,
        text IS NOT NULL AS valid_utf8, left(text, 100) AS preview
    FROM landed_files
)"""

_CELL_PATTERN = r'("(?:[^"\\]|\\.)*"|[^,]*),'
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_NUMERIC_COLUMN_SPECS = {
    "list_price": (_DECIMAL_PATTERN, "DOUBLE"),
    "discount": (_DECIMAL_PATTERN, "DOUBLE"),
    "quantity": (r"[+-]?\d+", "INT"),
    "sales": (_DECIMAL_PATTERN, "DOUBLE"),
    "profit": (_DECIMAL_PATTERN, "DOUBLE"),
}


def _cell_sql(name: str) -> str:
    return f"cells[{RETAIL_COLUMNS.index(name) + 1}]"


def _cast_cell_sql(name: str) -> str:
    if name not in _NUMERIC_COLUMN_SPECS:
        return f"{_cell_sql(name)} AS {name}"
    pattern, sql_type = _NUMERIC_COLUMN_SPECS[name]
    matches_pattern = f"regexp_full_match({_cell_sql(name)}, '{pattern}')"
    return f"if({matches_pattern}, try_cast({_cell_sql(name)} AS {sql_type}), NULL) AS {name}"


CSV_LINES_CTE = rf"""{FILES_CTE},
csv_files AS (
    SELECT file_id, landed_at,
        list_filter(regexp_split_to_array(text, '\r?\n'),
            lambda line: NOT regexp_full_match(line, '[ \t]*')) AS lines,
        regexp_replace(lines[1], '^\x{{FEFF}}', '') AS header
    FROM files WHERE valid_utf8 AND ends_with(object_key, '.csv')
),
csv_lines AS (
    SELECT *, {", ".join(map(_cast_cell_sql, RETAIL_COLUMNS))}
    FROM (
        SELECT *, list_transform(regexp_extract_all(raw_line || ',', '{_CELL_PATTERN}', 1), lambda cell:
            nullif(if(cell LIKE '"%"',
                regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g'), cell), '')
        ) AS cells
        FROM (SELECT file_id, landed_at, header, unnest(lines[2:]) AS raw_line FROM csv_files)
    )
)"""

RESPONSES_CTE = """
answers AS (
    SELECT notice_id, received_at, record_pos, file_id,
        CASE WHEN is_empty THEN 400 WHEN valid_utf8 THEN 200 ELSE 500 END AS status_code,
        CASE status_code
            WHEN 400 THEN 'Empty records.' WHEN 200 THEN '"Data stream processing complete."'
        END AS body,
        if(uri IS NULL, NULL, records.bucket) AS bucket,
        if(uri IS NULL, NULL, records.object_key) AS object_key,
        preview,
        CASE
            WHEN status_code <> 500 THEN NULL
            WHEN uri IS NULL THEN 'bad_payload'
            WHEN file_id IS NULL THEN 'missing_file'
            ELSE 'invalid_utf8'
        END AS error
    FROM records LEFT JOIN files USING (bucket, object_key)
)"""

PARSE_NOTIFICATIONS = f"""
WITH {RECORDS_CTE}
SELECT notice_id, record_pos, bucket, object_key, uri FROM records
"""

LANDING_FILE_AUDIT = f"""
WITH {FILES_CTE}
SELECT file_id, bucket, object_key, size_bytes, valid_utf8, preview FROM files
"""

ARRIVAL_CHECK = f"""
WITH {RECORDS_CTE}, {FILES_CTE}, {RESPONSES_CTE}
SELECT * EXCLUDE (record_pos, file_id) FROM answers WHERE coalesce(record_pos, 0) = 0
"""

NOTIFICATION_STATUS = f"""
WITH {RECORDS_CTE}, {FILES_CTE}, {RESPONSES_CTE}
SELECT * EXCLUDE (file_id) FROM answers
"""

LANDING_RECONCILIATION = f"""
WITH {RECORDS_CTE}
SELECT bucket, object_key, file_id,
    count(DISTINCT notice_id) AS notices, count(notice_id) AS mentions,
    min(received_at) AS first_received_at,
    CASE
        WHEN file_id IS NULL THEN 'missing_file'
        WHEN count(notice_id) = 0 THEN 'unannounced'
        WHEN min(record_pos) = 0 THEN 'handled'
        ELSE 'overlooked'
    END AS status
FROM (SELECT * FROM records WHERE uri IS NOT NULL) FULL JOIN landed_files USING (bucket, object_key)
GROUP BY 1, 2, 3
"""

DUPLICATE_FILE_DROPS = """
SELECT file_id, object_key,
    first_value(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id)
        AS original_file_id,
    octet_length(content) AS size_bytes, count(*) OVER (PARTITION BY content) AS copies
FROM landed_files WHERE octet_length(content) > 0
QUALIFY file_id <> original_file_id
"""

CSV_SCAN_TYPED = f"""
WITH {CSV_LINES_CTE}
SELECT file_id, {RETAIL_SELECT_LIST} FROM csv_lines
"""

_UNPARSABLE_COLUMN_EXPRS = ", ".join(
    f"if({_cell_sql(name)} IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
    for name in _NUMERIC_COLUMN_SPECS
)

CSV_QUARANTINE = rf"""
WITH {CSV_LINES_CTE},
judged AS (
    SELECT file_id, raw_line, len(cells)::INT AS n_cells, concat_ws(',', {_UNPARSABLE_COLUMN_EXPRS}) AS bad,
        CASE
            WHEN regexp_replace(raw_line, '^\x{{FEFF}}', '') = header THEN 'repeated_header'
            WHEN n_cells < 19 THEN 'too_few_cells'
            WHEN n_cells > greatest(19, len(regexp_extract_all(header || ',', '{_CELL_PATTERN}')))
                THEN 'too_many_cells'
            WHEN bad <> '' THEN 'bad_number'
            WHEN order_id IS NULL OR product_name IS NULL THEN 'missing_key'
        END AS reason
    FROM csv_lines
)
SELECT file_id, raw_line, n_cells, reason, if(reason = 'bad_number', bad, NULL) AS bad_columns
FROM judged WHERE reason IS NOT NULL
"""

CSV_HEADER_AUDIT = f"""
WITH {CSV_LINES_CTE},
headers AS (
    SELECT file_id, string_split(header, ',') AS written,
        list_filter(string_split(replace(header, ' ', '_'), ','),
            lambda name: name NOT IN ('unnamed', 'operational_notes', 'noise_field')) AS kept,
        list_transform(kept, lambda name:
            translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS folded
    FROM csv_files WHERE header IS NOT NULL
)
SELECT file_id, array_to_string(kept, ',') AS clean_header,
    len(list_filter(written, lambda name: contains(name, ' ')))::INT AS renamed,
    (len(written) - len(kept))::INT AS dropped,
    list_unique(folded) < len(folded) AS has_collision,
    folded = {list(RETAIL_COLUMNS)} AS matches_schema
FROM headers
"""
