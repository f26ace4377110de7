"""Read-only analyses of devices, patches, alerts, activity, assets and release lifecycles."""
