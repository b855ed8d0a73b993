"""DataFrame operators of the subscription domain, grouped by business area."""
