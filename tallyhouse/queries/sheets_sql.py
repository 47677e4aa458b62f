"""DuckDB SQL equivalents of the queries that reshape exported sheets."""

from __future__ import annotations

from tallyhouse.queries.shared_sql import is_numeric, number

# CTEs: each data cell with its header, row label, month and whether it is left of the "_" sentinel column.
_CELLS = r"""
filled AS (SELECT * FROM sheet_cells WHERE cell IS NOT NULL),
stops AS (SELECT sheet_id, min(col_no) AS stop FROM filled WHERE row_no = 0 AND col_no > 1 AND cell = '_' GROUP BY 1),
cells AS (
    SELECT c.*, h.cell AS header, l.cell AS label, coalesce(c.col_no < stop, true) AS inside,
           regexp_extract(h.cell, '^[^_]*_([A-Za-z]{3}\d\d)$', 1) AS period,
           try_strptime(period[1:3] || if(period[4:5] > '36', '19', '20') || period[4:5], '%b%Y')::DATE AS score_month
    FROM filled c LEFT JOIN stops USING (sheet_id)
    LEFT JOIN filled h ON h.sheet_id = c.sheet_id AND h.col_no = c.col_no AND h.row_no = 0 AND h.col_no > 1
    LEFT JOIN filled l ON l.sheet_id = c.sheet_id AND l.row_no = c.row_no AND l.col_no = 1
    WHERE c.row_no >= 3)
"""

WIDE_RECORDS = f"""
WITH {_CELLS},
ranked AS (SELECT *, col_no = max(col_no) OVER (PARTITION BY sheet_id, row_no, header, inside) AS wins FROM cells)
SELECT sheet_id, row_no, max(cell) FILTER (col_no = 0) AS bottler_cn, max(cell) FILTER (col_no = 1) AS bottler_en,
       coalesce(list(struct_pack(name := header, cell := cell) ORDER BY header)
                FILTER (inside AND wins AND header IS NOT NULL), []) AS measures
FROM ranked GROUP BY ALL
"""

LONG_SCORES = f"""
WITH {_CELLS}
SELECT sheet_id, row_no, col_no, split_part(label, '_', 1) AS bottler,
       if(contains(label, '_'), label[strpos(label, '_') + 1:], NULL) AS channel,
       split_part(header, '_', 1) AS kpi, score_month, {number("cell")} AS score
FROM cells WHERE inside AND label <> '' AND score_month IS NOT NULL AND {is_numeric("cell")}
"""

REJECTED_CELLS = f"""
WITH {_CELLS}
SELECT sheet_id, row_no, col_no, cell,
       CASE WHEN coalesce(label, '') = '' THEN 'no_label' WHEN coalesce(header, '') = '' THEN 'no_header'
            WHEN score_month IS NULL THEN 'bad_header' WHEN NOT {is_numeric("cell")} THEN 'not_number' END AS reason
FROM cells WHERE inside AND col_no > 1 AND cell <> '' AND reason IS NOT NULL
"""
