"""DataFrame building blocks: decoders, the as-of join, changelog state, lifecycle
state, weather responses, running maxima and model training."""
