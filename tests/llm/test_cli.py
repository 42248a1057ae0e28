from duetide.llm.__main__ import build_parser, run_query
from duetide.llm.token_files import read_token_files
from tests.llm.corpus import create_documents
from tests.support import collect_sorted_rows


def test_run_query_saves_results_and_keeps_output_files(
    session, tmp_path, output, tokenizer_dir
):
    create_documents(session, [(2, "a cat"), (1, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["token_file_index", "--source", str(tmp_path), "--save", f"{output}-rows"]
    argv += ["--output", output, "--tokenizer-dir", tokenizer_dir]
    saved_df = session.read.parquet(run_query(session, build_parser().parse_args(argv)))
    for df in (saved_df, read_token_files(session, output)):
        assert collect_sorted_rows(df, "doc_id", "start", "n_tokens") == [
            (1, 0, 1),
            (2, 1, 3),
        ]
