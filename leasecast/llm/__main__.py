"""Command-line interface: ``python -m leasecast.llm <job> --data-dir ...``."""

from collections.abc import Sequence

from leasecast import cli
from leasecast.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job named in ``argv``."""
    cli.main(
        argv, "leasecast.llm", {name: getattr(jobs, name) for name in jobs.__all__}
    )


if __name__ == "__main__":
    main()
