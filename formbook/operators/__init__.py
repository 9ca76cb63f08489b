"""DataFrame-to-DataFrame transformations. They read no input files and write no output."""
