"""Change plans: map staged streams to the target's entities and compare them with snapshots."""
