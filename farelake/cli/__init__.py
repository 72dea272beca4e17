"""Command-line interface. Exits with 0 on success, 1 if a job or data test fails, and 2 on invalid arguments."""

import logging
from collections.abc import Sequence

from farelake.cli.arguments import build_parser
from farelake.session import get_session, object_store_settings

logger = logging.getLogger("farelake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    object_store_conf = (
        object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
    )
    try:
        args.run(get_session(object_store_conf | dict(args.conf)), args)
    except Exception as error:
        logger.error("%s failed: %s", args.command, error, exc_info=args.debug)
        return 1
    return 0
