from __future__ import annotations

import re
from pathlib import Path
from tests.support import to_multiset, write_files
from tests.workbook_files import make_score_sheet, make_workbook

ROOT = Path(__file__).parents[1]


def test_readme_examples_run(spark, tmp_path):
    files = {
        "staging/events/load_1/a.csv": "id\n1",
        "staging/orders/load_1/a.csv": "pay_date,barcode,quantity,price\n2016-03-01,B1,2,60",
        "staging/products/load_1/a.csv": "barcode,name\nB1,tea",
        "workbooks/a.xlsx": make_workbook(
            {"score": make_score_sheet(["Total_Mar16"], [None, "SH_Total", 80])}
        ),
        "graph.csv": "link,a,b",
    }
    write_files(tmp_path, files)
    code = "\n".join(
        re.findall(
            r"```python\n(.*?)```",
            (ROOT / "README.md").read_text(encoding="utf-8"),
            re.DOTALL,
        )
    )
    code = re.sub(
        r'"(?=warehouse"|staging|workbooks"|graph\.csv)', f'"{tmp_path}/', code
    )
    namespace = {"session": spark}
    exec(code.replace("build_session()", "session"), namespace)
    assert namespace["store"].count() == 5
    assert to_multiset(namespace["job"].read()) == to_multiset([(1, "B1", "tea")])
