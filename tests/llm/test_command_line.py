from roomreel.llm.__main__ import main
from roomreel.llm.token_store import TokenStore
from tests.llm.support import create_documents_df, token_ids
from tests.support import ordered


def test_writes_query_result_and_token_store_to_output_path(spark, tmp_path):
    create_documents_df(spark, [(1, "Same"), (2, "same")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for command in ("exact_copies", "token_store"):
        main([command, "--input", str(tmp_path), "--output", str(tmp_path / command)])
    assert ordered(
        spark.read.parquet(str(tmp_path / "exact_copies")).select("doc_id", "keep_id")
    ) == [(1, 2), (2, 2)]
    assert TokenStore.open(str(tmp_path / "token_store")).get(2).tolist() == token_ids(
        "same"
    )
