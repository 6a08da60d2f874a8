"""DataFrame -> DataFrame building blocks: cleaning, profiles, statistics,
quality reports, sampling, corrections and the demand model."""
