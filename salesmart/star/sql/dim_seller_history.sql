FROM seller_versions
