"""Raw feeds from CSV files. All rows are made up for these tests."""

import pytest

from coldchain import config
from coldchain.plans.intake import intake_csv_feeds
from coldchain.sources.files import read_csv
from coldchain.sources.versions import VersionedStore


def test_columns_are_matched_by_header_and_text_is_exact(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,n,x\n" Ann, ""A""\n b ",1,2.5\n,,\n')
    (tmp_path / "b.csv").write_text('x,name,n\nNaN, é ,-3\n')
    found = sorted(map(tuple, read_csv(spark, str(tmp_path), "name string, n bigint, x double").collect()), key=str)
    assert str(found) == str(sorted([(' Ann, "A"\n b ', 1, 2.5), (None, None, None), (" é ", -3, float("nan"))], key=str))


def test_headers_are_found_without_reading_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"n",name\n1,b\n')
    rows = read_csv(spark, str(tmp_path), "name string, n bigint")
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1
    assert rows.collect() == [("b", 1)]
    # A text whose second line looks like a header of another order.
    (tmp_path / "a.csv").write_text('n,name\n1,"b\nname,n\nc"\n')
    assert read_csv(spark, str(tmp_path), "name string, n bigint").collect() == [("b\nname,n\nc", 1)]


@pytest.mark.parametrize("text,reason", [("name,other\na,1\n", "no header"), ("name,n\na,b\n", "not a bigint"),
                                         ("name,n\na\n", "MALFORMED"), ("name,n\na,1,2\n", "MALFORMED")])
def test_wrong_files_stop_the_run(spark, tmp_path, text, reason):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match=reason):
        read_csv(spark, str(tmp_path), "name string, n bigint").collect()


def test_missing_files_stop_the_run_and_leave_the_tables(spark, tmp_path, store):
    def lay_out(*feeds):
        for feed in feeds:
            (tmp_path / feed).mkdir()
            names = [column.split()[0] for column in config.FEED_COLUMNS[feed].split(", ")]
            (tmp_path / feed / "a.csv").write_text(",".join(names) + "\n" + "1" + "," * (len(names) - 1) + "\n")

    lay_out(config.SALES, config.WEATHER)
    with pytest.raises(FileNotFoundError):
        intake_csv_feeds(spark, str(tmp_path), store)
    lay_out(config.PROMOTIONS)
    profile = {(r.feed, r.column_name): tuple(r)[2:] for r in intake_csv_feeds(spark, str(tmp_path), store).collect()}
    assert profile[config.SALES, "product_id"] == (1, 0, 1) and profile[config.SALES, "category"] == (1, 1, 0)
    assert profile[config.INVENTORY, "date"] == (0, 0, 0)
    assert VersionedStore(spark, f"{store}/feeds").read(config.PROMOTIONS).first().customer_id == 1
