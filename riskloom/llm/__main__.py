"""Run one corpus operator over a folder of tables, and show or store its report."""

import argparse
from collections.abc import Sequence

from riskloom.llm.queries import REPORTS
from riskloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m riskloom.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=reports, metavar="NAME", help="one of the reports below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, benchmark and pages",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)
    result = reports[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
