"""DataFrame building blocks: checked broadcasts and joins, aggregates, global ordering, graph walks."""
