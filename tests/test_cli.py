"""The command-line form of the job, end to end on files the test writes."""

import pytest

from fieldscope.cli import main, parse_arguments
from fieldscope.sources.sinks import CSV, read_report


def test_parse_arguments():
    args = parse_arguments(["-mean", "-column", "a;b", "-dataset:csv", ";", "in.txt", "-save:csv", "|", "out"])
    assert (args.mode, args.columns, args.dataset_sep, args.dataset_path, args.save_sep) == ("-mean", "a;b", ";", "in.txt", "|")
    with pytest.raises(ValueError):
        parse_arguments(["-mean", "-allstats", "-dataset:parquet", "x", "-save:parquet", "y"])
    with pytest.raises(ValueError):
        parse_arguments(["-mean", "-dataset:parquet", "x"])


def test_text_to_text(spark, tmp_path):
    # A made-up feed: a quoted field with the delimiter, a blank line and a ragged line.
    source = tmp_path / "feed.txt"
    source.write_text('north;oak;3;12.5\r\nsouth;"elm;ash";11;-2.75\r\n\r\neast;fir;6\r\nnorth;yew;28;.5\r\n')
    target = str(tmp_path / "report")
    assert main(["-allstats", "-dataset:csv", ";", str(source), "-save:csv", "|", target]) == 0
    rows = {(r[0], r[1], r[2]): r[3] for r in read_report(spark, target, CSV, "|").collect()}
    assert rows[("_2", "elm;ash", "Frequency")] == 1
    assert rows[("_1", "north", "Percentage")] == 66.67
    assert rows[("_3", "Number", "max")] == 28
    assert rows[("_4", "Number", "min")] == -2.75
    # An existing target is an error and is left as it was.
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["-allstats", "-dataset:csv", ";", str(source), "-save:csv", "|", target])
    assert len(read_report(spark, target, CSV, "|").collect()) == len(rows)
