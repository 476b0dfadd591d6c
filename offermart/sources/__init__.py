"""Schema-validated readers for the warehouse tables, and the filters that jobs apply to them."""
