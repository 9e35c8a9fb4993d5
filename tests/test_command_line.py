import pytest

from cardrisk.__main__ import main, get_named_queries
from cardrisk.sources.exports import EXTRACT_COLUMN_MAPPING
from tests.builders import make_transaction
from tests.comparing import assert_rows_equal


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_prints_and_writes_query_result(folder, small_dir, capsys):
    main(["run", "class_shares", small_dir, "--output", folder.path])
    assert "share_pct" in capsys.readouterr().out
    assert folder.read_rows().count() == 3


def test_missing_input_exits_with_error_message(folder):
    with pytest.raises(SystemExit, match="Path does not exist"):
        main(["run", "class_shares", folder.path])


def test_end_to_end_from_flat_extract_to_predictions(spark, folder, tmp_path, capsys):
    rows = [
        make_transaction(n, amount=n + 500 * (n > 59), outcome=int(n > 59))
        for n in range(200)
    ]
    lines = [
        ",".join(str(row[name]) for name in EXTRACT_COLUMN_MAPPING.values())
        for row in rows
    ]
    (tmp_path / "cards.csv").write_text(
        "\n".join([",".join(EXTRACT_COLUMN_MAPPING), *lines])
    )
    extract_path, load_dir, train_dir, score_dir = (
        (folder / name).path for name in ("cards.csv", "loaded", "built", "scored")
    )

    main(["load", extract_path, load_dir, "--table", "extracted", "--flat-extract"])
    main(
        [
            "train",
            "extracted",
            train_dir,
            "--trees",
            "2",
            "--exclude",
            "account_number",
            "cvv",
        ]
    )
    main(["score", f"{train_dir}/models", f"{load_dir}/transactions", score_dir])
    with pytest.raises(SystemExit, match="would replace the transactions"):
        main(["score", f"{train_dir}/models", score_dir, score_dir])
    with pytest.raises(SystemExit, match="does not meet the expectation"):
        main(
            [
                "score",
                f"{train_dir}/models",
                "extracted",
                score_dir,
                "--expect",
                "prediction = 1",
            ]
        )
    main(["history", train_dir])
    assert "smote_data" in capsys.readouterr().out

    counts_df = spark.read.parquet(score_dir).groupBy("outcome", "prediction").count()
    assert_rows_equal(counts_df, [(False, 0.0, 60), (True, 1.0, 140)])
