"""Statistical estimates and predictive models. Each is reproducible from its inputs and seed."""
