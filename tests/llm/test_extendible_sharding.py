from weft.llm.extendible_sharding import shard_rows

LIMIT = 1000


def shards(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, size long, shard string")
    return df, shard_rows(df, ["doc_id"], "size", LIMIT).collect()


def test_only_oversized_buckets_split(spark):
    sizes = {i: (i * 37) % 90 for i in range(2000)}
    df, got = shards(spark, [(i, s, None) for i, s in sizes.items()])
    assert sorted(r.doc_id for r in got) == sorted(sizes)
    total = {}
    for r in got:
        assert len(r.shard) == r.shard_bits
        total[r.shard] = total.get(r.shard, 0) + sizes[r.doc_id]
    assert all(r.shard_bytes == total[r.shard] <= LIMIT for r in got)
    for a in total:  # prefix-free, and no bucket was split without need
        assert not any(b != a and b.startswith(a) for b in total)
        assert sum(s for b, s in total.items() if b.startswith(a[:-1])) > LIMIT


def test_one_row_above_the_limit_stands_alone(spark):
    _, got = shards(spark, [(i, 5000 if i == 7 else 10, "x") for i in range(300)])
    large = [r for r in got if r.shard_bytes > LIMIT]
    assert [r.doc_id for r in large] == [7]
    assert large[0].shard_rows == 1


def test_repeated_rows_null_keys_and_null_sizes(spark):
    _, got = shards(spark, [(1, 400, None)] * 10 + [(None, None, None), (2, None, None)])
    assert len(got) == 12
    assert all(r.shard_bytes <= LIMIT for r in got)


def test_small_and_empty_tables(spark):
    _, got = shards(spark, [(1, 10, None), (2, 20, None)])
    assert {(r.shard, r.shard_bytes) for r in got} == {("", 30)}
    assert shards(spark, [])[1] == []
