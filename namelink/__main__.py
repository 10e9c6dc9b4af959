from namelink.cli import main

main()
