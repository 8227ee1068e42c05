"""End-to-end tests for the sender and receiver CLI commands."""

from tests.support import column, fetch_labels, pairs
from veiljoin import Index
from veiljoin.cli import main


def test_build_exchange_match_then_update_and_match_again(spark, tmp_path, capsys):
    def run_cli(command, **options):
        values = {
            k: v if k == "format" else f"{tmp_path}/{v}" for k, v in options.items()
        }
        return main(
            [command, *(f"--{k.replace('_', '-')}={v}" for k, v in values.items())]
        )

    (tmp_path / "records.csv").write_text(
        "item,label,seq\n007,new,10\n007,old,9\n8,eight,1\n"
    )
    (tmp_path / "probes.csv").write_text("item\n007\n7\n")
    (tmp_path / "log.csv").write_text(
        "change_id,op,item,label\n10,upsert,7,seven\n9,remove,7,\n"
    )
    sender_opts = {"secret_file": "sender.key"}
    receiver_opts = {"secret_file": "own.key", "session": "own"}

    assert (
        run_cli("secret", secret_file="sender.key")
        == run_cli("secret", secret_file="own.key")
        == 0
    )
    assert (
        run_cli(
            "build", input="records.csv", format="csv", index="index", **sender_opts
        )
        == 0
    )
    assert run_cli("export", index="index", output="export1") == 0
    assert (
        run_cli(
            "request",
            input="probes.csv",
            format="csv",
            request="request",
            **receiver_opts,
        )
        == 0
    )
    assert run_cli("answer", request="request", response="response", **sender_opts) == 0
    assert (
        run_cli(
            "match",
            response="response",
            index="export1",
            output="found1",
            **receiver_opts,
        )
        == 0
    )
    assert pairs(spark.read.parquet(f"{tmp_path}/found1")) == {"007": "new"}

    assert (
        run_cli("update", input="log.csv", format="csv", index="index", **sender_opts)
        == 0
    )
    assert (
        run_cli("export", index="index", output="export2")
        == run_cli("verify", index="export2")
        == 0
    )
    assert run_cli("match", index="export2", output="found2", **receiver_opts) == 0
    assert pairs(spark.read.parquet(f"{tmp_path}/found2")) == {
        "007": "new",
        "7": "seven",
    }

    assert (
        run_cli("update", input="log.csv", format="csv", index="export2", **sender_opts)
        == 2
    )
    assert "is an export" in capsys.readouterr().err


def test_build_quarantines_only_the_malformed_line(spark, tmp_path, secret, capsys):
    def run_build(index_name, *inputs):
        files = [f"{tmp_path}/{file}" for file in inputs]
        options = {"index": index_name, "secret-file": "key", "quarantine": "q"}
        flags = [f"--{option}={tmp_path}/{value}" for option, value in options.items()]
        return main(
            [
                "build",
                f"--format={files[0].rpartition('.')[2]}",
                *flags,
                "--input",
                *files,
            ]
        )

    # The unclosed quote and the swapped header are intentional, synthetic test data.
    (tmp_path / "in.csv").write_text('item,label,seq\nz,w,0\na,"x,1\nb,y,2\nc,z,3\n')
    (tmp_path / "swapped.csv").write_text("label,item,seq\nv,d,4\n")
    (tmp_path / "in.json").write_text('{"item":1e5,"label":1.50}\n{"item":\n')
    secret.save(tmp_path / "key")

    assert (
        run_build("index", "in.csv") == 0 and "1 malformed" in capsys.readouterr().err
    )
    index = Index.open(spark, f"{tmp_path}/index")
    assert fetch_labels(index, secret, "zabc") == {"z": "w", "b": "y", "c": "z"}
    assert column(spark.read.parquet(f"{tmp_path}/q/lines"), "line") == ['a,"x,1']
    assert run_build("refused", "in.csv", "swapped.csv") == 2
    assert run_build("numbers", "in.json") == 0
    assert fetch_labels(Index.open(spark, f"{tmp_path}/numbers"), secret, ["1e5"]) == {
        "1e5": "1.50"
    }
