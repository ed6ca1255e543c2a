"""Jobs: compositions of operators that read inputs and publish warehouse tables."""
