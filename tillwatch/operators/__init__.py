"""DataFrame -> DataFrame building blocks: features, models, thresholds, feed decoding and assembly."""
