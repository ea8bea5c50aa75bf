FROM {build_sector_mart}
