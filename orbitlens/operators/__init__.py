"""DataFrame -> DataFrame transforms.  None of them performs I/O."""
