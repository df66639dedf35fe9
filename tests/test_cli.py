from loomkit import cli


def test_unknown_job_is_refused(capsys):
    assert cli.main(["no_such_job", "--tables", "/t"]) == 2


def test_stream_flags():
    args = cli.stream_parser().parse_args(["top_urls", "--input", "/i", "--out", "/o", "--checkpoint", "/c", "--keep-running"])
    assert (args.job, args.in_dir, args.keep_running, args.name) == ("top_urls", "/i", True, None)
