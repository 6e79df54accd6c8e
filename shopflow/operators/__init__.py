"""DataFrame -> DataFrame operators; each works on batch and streaming frames alike
unless its docstring says otherwise."""
