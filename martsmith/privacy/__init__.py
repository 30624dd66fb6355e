"""Jobs that process right-to-erasure requests and publish pseudonymized data for analysts."""
