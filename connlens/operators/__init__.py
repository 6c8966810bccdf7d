"""DataFrame-to-DataFrame operators. Each works on a batch or a streaming DataFrame
unless its docstring says otherwise."""
