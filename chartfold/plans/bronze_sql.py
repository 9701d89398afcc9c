"""DuckDB SQL for the plans in ``bronze``. Assumes well-formed quoting and counts quotes to find record boundaries."""

from chartfold.plans.gold_sql import DOCUMENTS
from chartfold.sources.schemas import SOURCES

_EXPECTED_COLUMNS = ", ".join(
    f"('{source.name}', {list(source.columns)})" for source in SOURCES
)

LANDING = rf"""
csv_records AS (
    SELECT dataset, file_name, record_no, min(line_id) AS line_id, count(*) AS line_count,
           ltrim(string_agg(line_text, chr(10) ORDER BY line_id), if(record_no = 1, chr(65279), '')) AS record_text
    FROM (SELECT *, count(*) FILTER (dataset != 'patients' OR coalesce(quotes_before, 0) % 2 = 0)
                    OVER (PARTITION BY dataset, file_name ORDER BY line_id) AS record_no
          FROM (SELECT *, sum(len(line_text) - len(replace(line_text, '"', ''))) OVER (
                              PARTITION BY dataset, file_name ORDER BY line_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS quotes_before
                FROM csv_lines))
    GROUP BY dataset, file_name, record_no),
csv_values AS (
    SELECT *, [if(cell[2] = '"', replace(cell[3:-2], if(dataset = 'patients', '""', '\"'), '"'), cell[2:])
               FOR cell IN if(dataset = 'patients', regexp_extract_all(',' || record_text, ',("(""|[^"])*"|[^,]*)'),
                              regexp_extract_all(',' || record_text, ',("(\\"|[^"])*"|[^,]*)'))] AS cells
    FROM csv_records),
csv_headers AS (
    SELECT dataset, file_name, cells AS header, coalesce(known.names, []) AS expected,
           len(expected) > 0 AND list_sort([cell FOR cell IN cells IF cell IN expected]) = list_sort(expected)
               AS accepted
    FROM csv_values LEFT JOIN (VALUES {_EXPECTED_COLUMNS}) known (dataset, names) USING (dataset) WHERE record_no = 1),
landed AS (
    SELECT *, [nullif(cells[list_position(header, name)], '') FOR name IN expected] AS field_values
    FROM csv_values JOIN csv_headers USING (dataset, file_name)
    WHERE accepted AND record_no > 1 AND record_text != '')"""

LANDED_RECORDS = f"WITH {LANDING} SELECT dataset, field_values FROM landed"

HEADER_CHECKS = f"""
WITH {LANDING}
SELECT dataset, file_name, line_count, len([cell FOR cell IN header IF cell = ''])::INT AS unnamed_cells,
       coalesce(array_to_string([name FOR name IN expected IF name NOT IN header], ','), '') AS missing_columns,
       coalesce(array_to_string([cell FOR cell IN header IF cell != '' AND cell NOT IN expected], ','), '')
           AS extra_columns,
       positions != list_sort(positions) AS reordered, accepted
FROM (SELECT *, [list_position(header, name) FOR name IN expected IF name IN header] AS positions FROM csv_headers)
JOIN (SELECT dataset, file_name, count(*) AS line_count FROM csv_lines GROUP BY ALL) USING (dataset, file_name)"""

RAGGED_RECORDS = f"""
WITH {LANDING}
SELECT line_id, dataset, file_name, len(header)::INT AS header_cells, len(cells)::INT AS value_count, record_text
FROM landed WHERE len(cells) != len(header)"""

_LANDED_TABLES = ", ".join(f"""{source.name} AS (
        SELECT {", ".join(f"field_values[{position}] AS {name}" for position, name in enumerate(source.columns, start=1))}
        FROM landed WHERE dataset = '{source.name}')""" for source in SOURCES)

DOCUMENTS_FROM_CSV = f"WITH {LANDING}, {_LANDED_TABLES} SELECT * FROM ({DOCUMENTS})"
