"""Text files streamed from landing folders, with a stop in between."""

from rivulet.plans.landing import file_account, ingest_folders, text_file_stream


def test_every_line_is_accounted_for(spark, tmp_path):
    source, job = tmp_path / "in", str(tmp_path / "job")

    def land(name, text):
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(text.encode())

    def account():
        ingest_folders(text_file_stream(spark, str(source)), job)
        return {r.path.rsplit("/in/")[-1]: tuple(r)[1:] for r in file_account(spark, job).collect()}

    land("accounts_csv/a", "1,ann\n\nx,bob\n2,c\rd\n1,ann\n")
    land("words_csv/a", "mer;MER,3\n\n,5\na;b;c,1\n")
    first = account()
    assert first == {"accounts_csv/a": (5, 3, 2, 0), "words_csv/a": (4, 2, 1, 1)}
    assert account() == first
    land("words_json/late", '{"word_len":3}\n\n{"word_len":\n')
    land("elsewhere/b", "any\nline\n")
    assert account() == first | {"words_json/late": (3, 1, 1, 1), "elsewhere/b": (2, 0, 2, 0)}
    bad = spark.read.parquet(f"{job}/tables/accounts_csv").where("status = 'quarantine'")
    assert sorted((r.raw, r.reason) for r in bad.collect()) == [("", "cell_count"), ("x,bob", "id_not_int")]
