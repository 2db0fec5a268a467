"""Test null marker parsing using a synthetic port list."""

from tests.support import collect_rows
from wakeline.plans.inspection import profile_port_list

NULL_MARKERS = "NA,N/A,n/a,NULL,null,None,NaN,nan,-NaN,-nan,<NA>,#NA,#N/A,#N/A N/A,1.#IND,-1.#IND,1.#QNAN,-1.#QNAN"


def test_null_markers_parse_as_null_and_whitespace_is_preserved(
    spark, tmp_path, capsys
):
    sizes = [*NULL_MARKERS.split(","), "", " NA", " ", "na", "Large"]
    lines = [
        "Main Port Name,Harbor Size",
        *(f"Home,{size}" for size in sizes),
        "None,Large",
    ]
    (tmp_path / "ports.csv").write_text("\n".join(lines) + "\n")
    report = profile_port_list(spark, str(tmp_path / "ports.csv"))

    unknown_sizes = [
        ("' '", 1, None),
        ("' NA'", 1, None),
        ("'na'", 1, None),
        ("nan", 19, None),
    ]
    assert collect_rows(report.profile) == sorted(
        [
            ("rows", "*", 24, None),
            ("columns", "*", 2, None),
            ("duplicates", "*", 18, None),
            ("nulls", "harbor_size", 19, 100 * 19 / 24),
            ("nulls", "port_name", 1, 100 / 24),
            ("harbor_size", "'Large'", 2, None),
            *(
                (measure, *size)
                for measure in ("harbor_size", "unknown_size")
                for size in unknown_sizes
            ),
            ("unknown_total", "*", 22, None),
        ]
    )
    report.show_layout()
    stderr = capsys.readouterr().err
    assert (
        "Columns: port_name string, harbor_size string" in stderr
        and stderr.count("Row: ") == 5
    )
