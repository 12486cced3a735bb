"""Log files and histograms with odd content, made up for the tests."""
from thorax.sources.logs import read_log_files


def test_every_log_of_a_run_ends_with_its_last_line(spark, tmp_path):
    (tmp_path / "r").mkdir()
    for name, text in (("a.txt", "one\r\n\ntwo\n"), ("b.txt", "three\nfour\nfive\nsix"), ("c.txt", ""), ("d.txt", "\n")):
        (tmp_path / "r" / name).write_bytes(text.encode())
    got = sorted(tuple(r) for r in read_log_files(spark, str(tmp_path / "r")).collect())
    assert got == sorted([("r", 1, "one"), ("r", 2, ""), ("r", 3, "two"), ("r", 1, "three"), ("r", 2, "four"),
                          ("r", 3, "five"), ("r", 4, "six"), ("r", 1, "")])
