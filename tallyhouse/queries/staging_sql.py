"""DuckDB SQL equivalents of the staging validation queries."""

from __future__ import annotations

from tallyhouse.queries.feeds import INVENTORY_FIELDS, SHOW_FIELDS
from tallyhouse.queries.shared_sql import STAGED_RECORDS, day, alias_fields

HEADERS_PER_DELIVERY = f"""
WITH {STAGED_RECORDS},
counted AS (SELECT feed, load_no, header, count(*) AS n_files FROM headers GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY feed, load_no) = 1 AS load_ok,
       list_transform(string_split(header, ','), lambda name, place: if(name = '', 'X_' || place, name)) AS column_names
FROM counted
"""

QUOTED_SHOWS = f"""
WITH {STAGED_RECORDS},
unquoted AS (
    SELECT path, list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM records WHERE feed = 'shows' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*'))
SELECT path, {alias_fields(SHOW_FIELDS)} FROM unquoted
"""

MALFORMED_RECORDS = f"""
WITH {STAGED_RECORDS}
SELECT path, line_no::INT AS line_no, r.feed, line, len(fields)::INT AS n_fields,
       len(string_split(header, ','))::INT AS n_expected
FROM records r JOIN headers USING (path) WHERE n_fields <> n_expected
"""

FILES_AND_FOLDERS = """
WITH covered AS (
    SELECT string_split(path, '/') AS parts, unnest(range(1, len(parts) + 1)) AS depth, strlen(body) AS size, landed_at
    FROM staged_files)
SELECT array_to_string(parts[1:depth], '/') AS path,
       if(depth > 1, array_to_string(parts[1:depth - 1], '/'), NULL) AS parent,
       CASE max(len(parts) - depth) WHEN 0 THEN 'file' WHEN 1 THEN 'leaf' ELSE 'folder' END AS kind,
       count(*) AS n_files, sum(size)::BIGINT AS size_bytes, strftime(max(landed_at), '%Y-%m-%dT%H:%M:%S') AS modified
FROM covered GROUP BY 1, 2
"""

LATE_FILES = """
SELECT f.path, feed, f.load_no, max(date_diff('second', later.landed_at, f.landed_at)) AS seconds_late
FROM staged_files f JOIN staged_files later USING (feed) WHERE later.load_no > f.load_no
GROUP BY ALL HAVING seconds_late > 0
"""

TYPED_INVENTORY = rf"""
WITH {STAGED_RECORDS},
texts AS (SELECT load_no, {alias_fields(INVENTORY_FIELDS)} FROM records WHERE feed = 'inventory'),
typed AS (
    SELECT *, {day("snapshot_date")} AS as_date,
           CASE WHEN regexp_full_match(stock, '[+-]?\d+') THEN try_cast(stock AS INT) END AS as_int
    FROM texts)
SELECT load_no, as_date AS snapshot_date, warehouse_id, barcode, as_int AS stock,
       if(typed.snapshot_date IS NOT NULL AND as_date IS NULL, ['snapshot_date'], [])
       || if(typed.stock IS NOT NULL AND as_int IS NULL, ['stock'], []) AS bad_columns
FROM typed
"""
